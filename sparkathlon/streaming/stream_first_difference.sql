SELECT ping_id, vehicle_id, lag(ping_id) OVER trace AS previous_ping_id,
       speed_kmh - lag(speed_kmh) OVER trace AS speed_change,
       (epoch_us(recorded_at) - epoch_us(lag(recorded_at) OVER trace)) // 1000000 AS gap_seconds
FROM (SELECT DISTINCT * FROM vehicle_positions)
WHERE recorded_at IS NOT NULL AND isfinite(speed_kmh)
WINDOW trace AS (PARTITION BY vehicle_id ORDER BY recorded_at, ping_id)
