WITH days AS (
    SELECT vehicle_id, recorded_at::DATE AS day, count(DISTINCT ping_id) AS pings
    FROM vehicle_positions WHERE recorded_at IS NOT NULL GROUP BY ALL
),
kept AS (
    SELECT *, day - row_number() OVER (PARTITION BY vehicle_id ORDER BY day)::INT AS run
    FROM days
    QUALIFY count(*) OVER (PARTITION BY vehicle_id) >= 3 AND sum(pings) OVER (PARTITION BY vehicle_id) >= 10
)
SELECT vehicle_id, min(day) AS first_day, max(day) AS last_day, count(*)::INT AS day_count, sum(pings)::BIGINT AS pings
FROM kept
GROUP BY vehicle_id, run
