WITH pings AS (
    SELECT *, recorded_at > lag(recorded_at) OVER (PARTITION BY vehicle_id ORDER BY recorded_at) + INTERVAL 2 HOUR
               AS follows_silence
    FROM (SELECT DISTINCT * FROM vehicle_positions)
    WHERE recorded_at IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (follows_silence) OVER (PARTITION BY vehicle_id ORDER BY recorded_at) AS session_no
    FROM pings
)
SELECT vehicle_id, min(recorded_at) AS session_start, max(recorded_at) AS session_end, count(*) AS pings
FROM numbered
GROUP BY vehicle_id, session_no
