WITH annotations AS (
    SELECT image_id, try_cast(annotation AS JSON) -> '$[*]' AS items FROM image_detections WHERE split = 'train'
),
objects AS (
    SELECT image_id, (generate_subscripts(items, 1) - 1)::INT AS position, unnest(items) AS item
    FROM annotations
    WHERE list_bool_and([json_type(one) = 'OBJECT' FOR one IN items])
),
categorised AS (
    SELECT image_id, position, (item -> '$.category_id')::INT AS category_id, (item -> '$.bbox')::DOUBLE[] AS b
    FROM objects
    WHERE json_type(item -> '$.category_id') IN ('BIGINT', 'UBIGINT')
)
SELECT image_id, position, category_id, dense_rank() OVER (ORDER BY category_id)::INT AS class_index,
       [b[1], b[2], b[1] + b[3], b[2] + b[4]] AS box
FROM categorised
QUALIFY len(b) = 4
