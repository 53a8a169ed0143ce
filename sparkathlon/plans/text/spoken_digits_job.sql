WITH spoken AS (
    SELECT query_id, query_text,
           regexp_extract_all(lower(regexp_replace(query_text, '[[:punct:]]', '', 'g')), '[^\t-\r\x{85}\pZ]+') AS words,
           ['zero', 'one', 'two', 'three', 'four', 'five', 'six', 'seven', 'eight', 'nine'] AS digit_words
    FROM search_queries
),
converted AS (
    SELECT query_id,
           if(regexp_matches(query_text, '[0-9]'), words,
              [coalesce((list_position(digit_words, word) - 1)::VARCHAR, 'None') FOR word IN words]) AS pieces,
           if(len(pieces) = 0, '', array_to_string(pieces, '')) AS digits
    FROM spoken
)
SELECT query_id, '|' || digits || '|' AS answer, coalesce(regexp_full_match(digits, '[0-9]+'), false) AS is_number
FROM converted
