WITH scored AS (
    SELECT *,
           23 + (temp_c - 33) / 20 + 4.5 * (gas_raw - 415) / 200 + 9 * (smoke_ppm - 90) / 80
              + 3 * (flame_ir - 190) / 160 AS score,
           (co_ppm - score) / ((1 / 20) ^ 2 + (4.5 / 200) ^ 2 + (9 / 80) ^ 2 + (3 / 160) ^ 2) AS step
    FROM sensor_readings
    WHERE isfinite(temp_c) AND isfinite(gas_raw) AND isfinite(smoke_ppm) AND isfinite(flame_ir) AND isfinite(co_ppm)
)
SELECT reading_id, score,
       [temp_c + step / 20, gas_raw + step * 4.5 / 200, smoke_ppm + step * 9 / 80, flame_ir + step * 3 / 160] AS cleaned
FROM scored
