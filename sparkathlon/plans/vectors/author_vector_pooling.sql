WITH usable AS (
    SELECT *, embedding::DOUBLE[] AS vector FROM posts
    WHERE len(embedding) = 32 AND len([x FOR x IN embedding IF isfinite(x)]) = 32
      AND len([x FOR x IN embedding IF x <> 0]) > 0
),
dimensions AS (
    SELECT author_id, i, count(*) AS members, avg(vector[i]) AS mean,
           coalesce(avg(vector[i]) FILTER (title IS NOT NULL), 0) AS masked,
           arg_max(vector[i], post_id) FILTER (title IS NOT NULL) AS latest
    FROM usable, range(1, 33) r(i)
    WHERE author_id IS NOT NULL
    GROUP BY ALL
)
SELECT author_id, max(members) AS post_count, list(mean ORDER BY i) AS mean_vector,
       list(masked ORDER BY i) AS masked_mean, list(latest ORDER BY i) FILTER (latest IS NOT NULL) AS last_vector,
       list(mean ORDER BY i) || list(mean * masked ORDER BY i) AS fused
FROM dimensions
GROUP BY author_id
