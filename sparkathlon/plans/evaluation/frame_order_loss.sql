WITH frames AS (SELECT DISTINCT clip_id, frame_number, hand_z FROM clip_frames WHERE isfinite(hand_z)),
losses AS (
    SELECT i.clip_id, count(*) AS pairs,
           avg(greatest(0, -if(i.frame_number > j.frame_number, 1, -1) * (i.hand_z - j.hand_z))) AS mean_loss
    FROM frames i JOIN frames j ON i.clip_id = j.clip_id AND i.frame_number <> j.frame_number
    GROUP BY i.clip_id
),
sorted AS (
    SELECT clip_id, string_agg(frame_number, ' ' ORDER BY hand_z, frame_number) AS score_order FROM frames GROUP BY 1
)
SELECT clip_id, coalesce(pairs, 0) AS pairs, mean_loss, score_order FROM sorted LEFT JOIN losses USING (clip_id)
