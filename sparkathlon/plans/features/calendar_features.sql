WITH parsed AS (
    SELECT reading_id, try_strptime(logged_at, '%Y-%m-%d %H:%M:%S') AS lenient,
           if(strftime(lenient, '%Y-%m-%d %H:%M:%S') = logged_at, lenient, NULL) AS t,
           2 * pi() * (60 * hour(t) + minute(t)) / 1440 AS angle
    FROM sensor_readings
)
SELECT reading_id, t AS logged_time,
       if(t IS NULL, NULL, [year(t), month(t), day(t), dayofyear(t), hour(t), minute(t), second(t)])::INT[]
           AS time_parts,
       date_diff('second', TIMESTAMP '2010-01-01', t) AS seconds_since, (month(t) % 12 // 3)::INT AS month_season,
       CASE WHEN dayofyear(t) BETWEEN 60 AND 151 THEN 'spring' WHEN dayofyear(t) BETWEEN 152 AND 243 THEN 'summer'
            WHEN dayofyear(t) BETWEEN 244 AND 334 THEN 'autumn' WHEN t IS NOT NULL THEN 'winter' END AS day_season,
       round(sin(angle), 9) AS day_sin, round(cos(angle), 9) AS day_cos
FROM parsed
