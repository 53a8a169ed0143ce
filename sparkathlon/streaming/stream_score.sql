WITH inputs AS (
    SELECT reading_id, [if(isfinite(v), v, NULL) FOR v IN [temp_c, gas_raw, smoke_ppm, flame_ir]] AS x
    FROM sensor_readings
)
SELECT reading_id,
       list_sum([23, (x[1] - 33) / 20, 4.5 * (x[2] - 415) / 200, 9 * (x[3] - 90) / 80, 3 * (x[4] - 190) / 160])
           AS score,
       if(x[1] > 45, 1, 0) + if(x[2] > 550, 1, 0) + if(x[4] > 400, 2, 0) AS rule_points,
       (4 - list_count(x))::INT AS missing_inputs, rule_points >= 2 AS alarm
FROM inputs
