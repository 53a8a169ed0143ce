WITH pairs AS (SELECT hazard, panel_state FROM sensor_readings WHERE hazard IS NOT NULL AND panel_state IS NOT NULL),
counts AS (
    SELECT class_name, count(*) FILTER (hazard = class_name AND panel_state = class_name) AS tp,
           count(*) FILTER (hazard <> class_name AND panel_state = class_name) AS fp,
           count(*) FILTER (hazard = class_name AND panel_state <> class_name) AS fn
    FROM pairs, (SELECT hazard AS class_name FROM pairs UNION SELECT panel_state FROM pairs)
    GROUP BY ROLLUP (class_name)
),
rates AS (
    SELECT if(class_name IS NULL, 'micro', 'class') AS scope, coalesce(class_name, 'All') AS class_name, tp, fp, fn,
           tp / greatest(tp + fp, 1) AS "precision", tp / greatest(tp + fn, 1) AS recall,
           2 * tp / greatest(2 * tp + fp + fn, 1) AS f1, tp / greatest(tp + fp + fn, 1) AS iou
    FROM counts
),
weighed AS (
    SELECT *, unnest(['macro', 'weighted']) AS average, unnest([1, tp + fn]) AS w FROM rates WHERE scope = 'class'
)
SELECT * FROM rates
UNION ALL
SELECT average, 'All', sum(tp)::BIGINT, sum(fp)::BIGINT, sum(fn)::BIGINT, sum(w * "precision") / sum(w),
       sum(w * recall) / sum(w), sum(w * f1) / sum(w), sum(w * iou) / sum(w)
FROM weighed
GROUP BY average
