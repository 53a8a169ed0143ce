WITH numbers AS (
    SELECT split, column_name, count(*) AS row_count, count(*) - count(x) AS null_count,
           count(*) FILTER (isnan(x)) AS nan_count, count(DISTINCT x) FILTER (NOT isnan(x)) AS distinct_count
    FROM sensor_readings
    UNPIVOT INCLUDE NULLS (x FOR column_name IN (
        temp_c, humidity, gas_raw, smoke_ppm, co_ppm, flame_ir, pressure_hpa, vibration,
        sensor_x, sensor_y, flux_energy, anomaly_score
    ))
    GROUP BY ALL
),
texts AS (
    SELECT split, column_name, count(*), count(*) - count(x), 0, count(DISTINCT x)
    FROM (SELECT COLUMNS(*)::VARCHAR FROM sensor_readings)
    UNPIVOT INCLUDE NULLS (x FOR column_name IN (
        reading_id, logged_at, panel_state, resonance_str, control_program, alert_title, system_log, hazard, failure
    ))
    GROUP BY split, column_name
)
SELECT *, sum(nan_count) OVER (PARTITION BY split)::BIGINT AS split_nan_total
FROM (SELECT * FROM numbers UNION ALL SELECT * FROM texts)
