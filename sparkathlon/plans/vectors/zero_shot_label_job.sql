WITH usable AS (
    SELECT *, embedding::DOUBLE[] AS vector FROM posts
    WHERE len(embedding) = 32 AND len([x FOR x IN embedding IF isfinite(x)]) = 32
      AND len([x FOR x IN embedding IF x <> 0]) > 0
),
dimensions AS (
    SELECT topic, i, avg(vector[i]) AS mean
    FROM usable, range(1, 33) r(i)
    WHERE split = 'train' AND topic <> 'unsorted'
    GROUP BY ALL
),
classes AS (SELECT topic, list(mean ORDER BY i) AS vector FROM dimensions GROUP BY topic HAVING bool_or(mean <> 0)),
scored AS (
    SELECT post_id, c.topic, list_cosine_similarity(p.vector, c.vector) AS cosine
    FROM usable p, classes c
    WHERE split IN ('valid', 'test')
)
SELECT post_id, row_number() OVER (PARTITION BY post_id ORDER BY cosine DESC, topic)::INT AS place, topic, cosine
FROM scored
QUALIFY place <= 5
