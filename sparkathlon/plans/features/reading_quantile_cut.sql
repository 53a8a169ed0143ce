WITH timed AS (SELECT * FROM word_readings WHERE isfinite(reading_ms)),
readings AS (
    SELECT split, text_name, participant_id, avg((reading_ms = 0)::INT) AS skipped,
           list(reading_ms ORDER BY reading_ms) AS times
    FROM timed
    GROUP BY ALL
),
thresholds AS (
    SELECT split, text_name, participant_id, zero_share, (len(times) - 1) * zero_share AS place,
           times[floor(place)::INT + 1] AS below, times[ceil(place)::INT + 1] AS above,
           below + (above - below) * (place - floor(place)) AS threshold
    FROM readings, (SELECT coalesce(avg(skipped), 0) AS zero_share FROM readings WHERE split = 'train')
)
SELECT datapoint_id, zero_share, threshold, if(threshold - reading_ms > 1e-9, 0, reading_ms) AS cut_ms
FROM timed JOIN thresholds USING (split, text_name, participant_id)
