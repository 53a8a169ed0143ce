WITH cells AS (
    SELECT hazard, measurement, if(isfinite(cell), cell, NULL) AS x
    FROM (SELECT * FROM sensor_readings WHERE hazard IS NOT NULL)
    UNPIVOT INCLUDE NULLS (cell FOR measurement IN (
        temp_c, humidity, gas_raw, smoke_ppm, co_ppm, flame_ir, pressure_hpa, vibration
    ))
)
SELECT grouping(hazard) = 1 AS is_total, coalesce(hazard, 'All') AS hazard, measurement,
       100 * count(*) / (SELECT count(hazard) FROM sensor_readings) AS percent_of_rows,
       count(x) AS value_count, avg(x) AS mean, stddev_samp(x) AS deviation, min(x) AS minimum,
       quantile_cont(x, 0.25) AS q1, median(x) AS median, quantile_cont(x, 0.75) AS q3, max(x) AS maximum
FROM cells
GROUP BY measurement, ROLLUP (hazard)
