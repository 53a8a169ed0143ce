WITH tokens AS (
    SELECT doc_id, unnest(listed) AS token, generate_subscripts(listed, 1) AS place
    FROM (SELECT doc_id, regexp_extract_all(lower(text), '[\pL\pN_]{2,}') AS listed FROM documents)
),
terms AS (
    SELECT doc_id, token AS term FROM tokens
    UNION ALL
    SELECT doc_id, token || ' ' || lead(token) OVER (PARTITION BY doc_id ORDER BY place) FROM tokens
),
counts AS (SELECT doc_id, term, count(*) AS occurrences FROM terms WHERE term IS NOT NULL GROUP BY ALL),
vocabulary AS (
    SELECT term, ln((1 + (SELECT count(*) FROM documents)) / (1 + count(*))) + 1 AS idf
    FROM counts GROUP BY term ORDER BY sum(occurrences) DESC, term LIMIT 20000
)
SELECT doc_id, term, occurrences,
       occurrences * idf / sqrt(sum((occurrences * idf) ^ 2) OVER (PARTITION BY doc_id)) AS weight
FROM counts JOIN vocabulary USING (term)
