SELECT month(recorded_at)::INT AS month_no, vehicle_type, strftime(recorded_at, '%b') AS month_name,
       count(*) AS pings, count(DISTINCT vehicle_id) AS vehicles, avg(speed_kmh) AS mean_speed,
       median(speed_kmh) AS median_speed, max(speed_kmh) AS top_speed
FROM (SELECT DISTINCT * FROM vehicle_positions)
WHERE vehicle_type IS NOT NULL AND recorded_at IS NOT NULL AND isfinite(speed_kmh) AND speed_kmh > 0
GROUP BY ALL
