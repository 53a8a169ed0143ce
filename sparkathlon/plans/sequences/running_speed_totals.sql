SELECT ping_id, vehicle_id, row_number() OVER trace AS step_no, sum(speed_kmh) OVER trace AS running_sum,
       sum(speed_kmh) OVER (trace ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS remaining_sum,
       avg(speed_kmh) OVER trace AS running_mean
FROM (SELECT DISTINCT * FROM vehicle_positions)
WHERE recorded_at IS NOT NULL AND isfinite(speed_kmh)
WINDOW trace AS (PARTITION BY vehicle_id ORDER BY recorded_at, ping_id)
