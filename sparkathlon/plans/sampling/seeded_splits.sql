SELECT pair_id, row_number() OVER shuffled - 1 AS shuffle_position,
       row_number() OVER shuffled <= ceil(count(*) OVER () / 5) AS random_holdout,
       row_number() OVER in_class <= ceil(count(*) OVER (PARTITION BY relevance) / 10) AS stratified_holdout,
       ((row_number() OVER in_class - 1) % 5)::INT AS fold,
       md5(left_post_id || '42')[1] IN ('0', '1', '2') AS group_holdout
FROM post_pairs
WHERE relevance IS NOT NULL
WINDOW shuffled AS (ORDER BY md5(pair_id || '42'), pair_id),
       in_class AS (PARTITION BY relevance ORDER BY md5(pair_id || '42'), pair_id)
