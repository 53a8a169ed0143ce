WITH cells AS (
    SELECT hazard, measurement, x, min(x) OVER one AS low, max(x) OVER one - min(x) OVER one AS span
    FROM sensor_readings
    UNPIVOT (x FOR measurement IN (temp_c, humidity, gas_raw, smoke_ppm, co_ppm, flame_ir, pressure_hpa, vibration))
    WHERE isfinite(x) AND hazard IS NOT NULL
    WINDOW one AS (PARTITION BY measurement)
),
binned AS (SELECT *, if(span = 0, 0, least(floor(30 * (x - low) / span), 29))::INT AS bin FROM cells)
SELECT hazard, measurement, bin, low + span * bin / 30 AS bin_start, low + span * (bin + 1) / 30 AS bin_end,
       count(*) AS row_count
FROM binned
GROUP BY ALL
