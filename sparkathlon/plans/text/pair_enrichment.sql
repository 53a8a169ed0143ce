WITH sides AS (
    SELECT post_id, author_id, concat(title, chr(10), chr(10), body) AS text, length(text) AS chars,
           len(regexp_extract_all(text, '[^\t-\r\x{85}\pZ]+')) AS words
    FROM posts
)
SELECT pair_id,
       list_position(['no_relevant', 'relevant_minus', 'relevant', 'relevant_plus'], relevance) - 1 AS grade,
       coalesce(l.author_id = r.author_id, false)::INT AS same_author,
       l.text AS left_text, r.text AS right_text, abs(l.chars - r.chars)::INT AS length_gap,
       CASE WHEN l.chars + r.chars < 100 THEN 'Short' WHEN l.chars + r.chars < 200 THEN 'Medium' ELSE 'Long' END
           AS length_band,
       (l.words + r.words)::INT AS total_words
FROM post_pairs JOIN sides l ON l.post_id = left_post_id JOIN sides r ON r.post_id = right_post_id
WHERE relevance IS NULL OR relevance NOT IN ('doubles', 'unavailable')
