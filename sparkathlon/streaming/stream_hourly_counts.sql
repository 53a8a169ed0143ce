SELECT date_trunc('hour', recorded_at) AS hour_start, coalesce(vehicle_type, -1) AS vehicle_type, count(*) AS pings,
       avg(speed_kmh) FILTER (isfinite(speed_kmh)) AS mean_speed
FROM (SELECT DISTINCT * FROM vehicle_positions)
WHERE recorded_at IS NOT NULL
GROUP BY 1, 2
