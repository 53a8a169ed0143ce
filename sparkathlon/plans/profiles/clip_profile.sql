WITH cells AS (
    SELECT clip_id, frame_number, joint, if(isfinite(cell), cell, NULL) AS x
    FROM (SELECT DISTINCT * FROM clip_frames)
    UNPIVOT INCLUDE NULLS (cell FOR joint IN (hand_x, hand_y, hand_z, foot_x, foot_y, foot_z))
)
SELECT clip_id, joint, count(x) AS value_count, avg(x) AS mean, stddev_samp(x) AS deviation, min(x) AS minimum,
       max(x) AS maximum, arg_min(x, frame_number) AS first_value, arg_max(x, frame_number) AS last_value
FROM cells
GROUP BY ALL
