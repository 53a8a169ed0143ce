WITH cells AS (
    SELECT reading_id, name, if(isfinite(cell), cell, NULL) AS x
    FROM sensor_readings
    UNPIVOT INCLUDE NULLS (cell FOR name IN (
        temp_c, humidity, gas_raw, smoke_ppm, co_ppm, flame_ir, pressure_hpa, vibration
    ))
)
SELECT a.name AS column_a, b.name AS column_b, count(a.x + b.x) AS pair_count, covar_samp(a.x, b.x) AS covariance,
       nullif(corr(a.x, b.x), 'nan'::DOUBLE) AS correlation
FROM cells a JOIN cells b USING (reading_id)
GROUP BY ALL
