WITH pieces AS (
    SELECT post_id, body, regexp_extract_all(body, '[^\t-\r\x{85}\pZ]+') AS word_list,
           regexp_replace(body, '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g') AS trimmed,
           string_split(regexp_replace(trimmed, '([.!?])[\t-\r\x{85}\pZ]+', '\1<cut here>', 'g'), '<cut here>')
               AS sentences
    FROM posts
    WHERE body IS NOT NULL
)
SELECT post_id, length(body)::INT AS chars, len(word_list)::INT AS words,
       len(regexp_extract_all(body, '#'))::INT AS hashes,
       len(regexp_extract_all(body, '\.\.'))::INT AS double_dots,
       len(regexp_extract_all(body, '[[:punct:]]'))::INT AS punctuation,
       len(regexp_extract_all(body, '[ăâîșțĂÂÎȘȚ]'))::INT AS diacritics,
       nullif(sentences[1], '') AS first_sentence, nullif(sentences[-1], '') AS last_sentence,
       word_list[1] AS first_word,
       nullif(count(word_list[1]) OVER (PARTITION BY word_list[1]), 0) / count(word_list[1]) OVER () AS first_word_share
FROM pieces
