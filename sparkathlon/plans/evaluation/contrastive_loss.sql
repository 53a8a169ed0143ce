WITH queries AS (
    SELECT * FROM search_queries
    WHERE len(embedding) = 32 AND len([x FOR x IN embedding IF isfinite(x)]) = 32
      AND len([x FOR x IN embedding IF x <> 0]) > 0
),
corpus AS (
    SELECT * FROM posts
    WHERE len(embedding) = 32 AND len([x FOR x IN embedding IF isfinite(x)]) = 32
      AND len([x FOR x IN embedding IF x <> 0]) > 0
),
batched AS (
    SELECT query_language, query_id, q.embedding::DOUBLE[] AS asked, p.embedding::DOUBLE[] AS wanted,
           (row_number() OVER (PARTITION BY query_language ORDER BY query_id) - 1) // 32 AS batch_no
    FROM queries q JOIN corpus p ON post_id = correct_post_id
    WHERE query_language IS NOT NULL
),
per_query AS (
    SELECT query_language, batch_no, i.query_id,
           (ln(sum(exp(list_cosine_similarity(i.asked, j.wanted) / 0.2)))
               + ln(sum(exp(list_cosine_similarity(j.asked, i.wanted) / 0.2)))) / 2
               - max(list_cosine_similarity(i.asked, i.wanted) / 0.2) AS loss
    FROM batched i JOIN batched j USING (query_language, batch_no)
    GROUP BY ALL
)
SELECT query_language, batch_no, count(*)::INT AS batch_size, avg(loss) AS loss FROM per_query GROUP BY ALL
