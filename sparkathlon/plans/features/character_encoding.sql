WITH spelled AS (SELECT datapoint_id, regexp_extract_all(coalesce(word, ''), '(?s).') AS letters FROM word_readings),
vocabulary AS (
    SELECT list(letter ORDER BY letter) AS alphabet
    FROM (SELECT unnest(letters) AS letter FROM spelled UNION SELECT '-')
)
SELECT datapoint_id, list_resize([list_position(alphabet, letter) FOR letter IN letters], 47, 0) AS char_ids,
       len(letters) > 47 AS was_cut
FROM spelled, vocabulary
