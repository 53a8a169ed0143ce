WITH annotations AS (
    SELECT try_cast(annotation AS JSON) -> '$[*]' AS items FROM image_detections WHERE split = 'train'
),
annotated AS (
    SELECT unnest(items) -> '$.category_id' AS id
    FROM annotations
    WHERE list_bool_and([json_type(item) = 'OBJECT' FOR item IN items])
),
categories AS (
    SELECT category_id, row_number() OVER (ORDER BY category_id)::INT AS class_index
    FROM (SELECT DISTINCT id::INT AS category_id FROM annotated WHERE json_type(id) IN ('BIGINT', 'UBIGINT'))
),
images AS (
    SELECT image_id, try_cast(try_cast(pred_boxes AS JSON) AS DOUBLE[][]) AS boxes,
           try_cast(try_cast(pred_scores AS JSON) AS DOUBLE[]) AS scores,
           try_cast(try_cast(pred_labels AS JSON) AS BIGINT[]) AS labels
    FROM image_detections
    WHERE regexp_full_match(pred_boxes || pred_scores, '[\[\]0-9eE.,+\s-]*')
      AND regexp_full_match(pred_labels, '[\[\]0-9,\s-]*')
),
detections AS (
    SELECT image_id, (generate_subscripts(boxes, 1) - 1)::INT AS position, unnest(boxes) AS box,
           unnest(scores) AS raw_score, unnest(labels) AS label
    FROM images
    WHERE len([b FOR b IN boxes IF len(b) <> 4]) = 0 AND len(boxes) = len(scores) AND len(boxes) = len(labels)
)
SELECT image_id, position, category_id, class_index,
       [round(x, 2) FOR x IN [box[1], box[2], box[3] - box[1], box[4] - box[2]]] AS bbox, round(raw_score, 4) AS score
FROM detections JOIN categories ON label = category_id
WHERE raw_score >= 0.42
