WITH images AS (
    SELECT image_id, try_cast(try_cast(pred_boxes AS JSON) AS DOUBLE[][]) AS boxes,
           try_cast(try_cast(pred_scores AS JSON) AS DOUBLE[]) AS scores
    FROM image_detections
    WHERE regexp_full_match(pred_boxes || pred_scores, '[\[\]0-9eE.,+\s-]*')
),
sums AS (
    SELECT image_id, list_sum(scores) AS weight,
           list_sum([(b[1] + b[3]) / 2 * scores[i] FOR b, i IN boxes]) AS x,
           list_sum([(b[2] + b[4]) / 2 * scores[i] FOR b, i IN boxes]) AS y,
           list_sum([greatest(b[3] - b[1], 0) * greatest(b[4] - b[2], 0) FOR b IN boxes]) AS area,
           list_sum([2 * greatest(b[3] - b[1], 0) + 2 * greatest(b[4] - b[2], 0) FOR b IN boxes]) AS perimeter
    FROM images
    WHERE len([b FOR b IN boxes IF len(b) <> 4]) = 0 AND len(boxes) = len(scores)
)
SELECT image_id, if(weight > 0, x / weight, 320) AS centre_x, if(weight > 0, y / weight, 320) AS centre_y,
       least(greatest(floor(centre_x + 1e-9), 1), 640)::INT AS pixel_x,
       least(greatest(floor(centre_y + 1e-9), 1), 640)::INT AS pixel_y,
       coalesce(area, 0) AS total_area, coalesce(perimeter, 0) AS total_perimeter
FROM sums
