WITH usable AS (
    SELECT *, embedding::DOUBLE[] AS vector FROM posts
    WHERE len(embedding) = 32 AND len([x FOR x IN embedding IF isfinite(x)]) = 32
      AND len([x FOR x IN embedding IF x <> 0]) > 0
),
bank AS (
    SELECT vector FROM usable WHERE split = 'train'
    QUALIFY row_number() OVER (ORDER BY md5(post_id || '42')) <= greatest(count(*) OVER () // 10, 1)
),
distances AS (
    SELECT post_id, min(list_distance(usable.vector, bank.vector)) AS distance
    FROM usable, bank
    WHERE split IN ('valid', 'test')
    GROUP BY post_id
)
SELECT post_id, distance, floor(255 * (distance - low) / (high - low + 1e-9))::INT AS level
FROM distances, (SELECT min(distance) AS low, max(distance) AS high FROM distances)
