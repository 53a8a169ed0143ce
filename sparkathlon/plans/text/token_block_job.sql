WITH tokens AS (
    SELECT coalesce(source, '') AS shard, doc_id, unnest(listed) AS token, generate_subscripts(listed, 1) AS place
    FROM (SELECT doc_id, source, regexp_extract_all(text, '[^\t-\r\x{85}\pZ]+') AS listed FROM documents)
),
chained AS (
    SELECT shard, dense_rank() OVER (ORDER BY token)::INT AS token_id,
           row_number() OVER (PARTITION BY shard ORDER BY doc_id, place) - 1 AS step
    FROM tokens
)
SELECT shard, step // 128 AS block_no, list(token_id ORDER BY step) AS input_ids
FROM chained
GROUP BY shard, block_no
QUALIFY len(input_ids) = 128 OR count(*) OVER (PARTITION BY shard) = 1
