WITH words AS (
    SELECT datapoint_id, split, coalesce(word, '') AS w, length(w)::INT AS chars, string_split(word_id, '_') AS pieces,
           regexp_full_match(pieces[-2] || '_' || pieces[-1], '[0-9]{1,9}_[0-9]{1,9}') AS is_placed,
           regexp_full_match(w[-1], '[[:punct:]]') AS ends_in_mark
    FROM word_readings
)
SELECT datapoint_id, if(is_placed, pieces[-2]::INT, NULL) AS page, if(is_placed, pieces[-1]::INT, NULL) AS place, chars,
       len(regexp_extract_all(w, '[0-9]'))::INT AS digits, len(regexp_extract_all(w, '[[:punct:]]'))::INT AS marks,
       ends_in_mark, regexp_full_match(w[1], '\p{Lu}') AS capital_start,
       regexp_full_match(w[1], '[aeiouăâîAEIOUĂÂÎ]') AS vowel_start,
       regexp_full_match(if(ends_in_mark AND chars > 1, w[-2], w[-1]), '[aeiouăâîAEIOUĂÂÎ]') AS vowel_end,
       regexp_matches(w, '^(https|www)') AS is_link, (chars - mean) / (deviation + 1e-6) AS chars_scaled
FROM words, (SELECT avg(chars) AS mean, stddev_samp(chars) AS deviation FROM words WHERE split = 'train')
