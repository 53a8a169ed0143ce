WITH written AS (
    SELECT query_id, [regexp_replace(printf('%.6f', x::DOUBLE), '^-0\.0+$', '0.000000') FOR x IN embedding] AS texts
    FROM search_queries
    WHERE len(embedding) = 32 AND len([x FOR x IN embedding IF isfinite(x)]) = 32
)
SELECT query_id, array_to_string(texts, ';') AS cell, texts[1:32:2]::DOUBLE[] AS xs, texts[2:32:2]::DOUBLE[] AS ys,
       texts[1]::DOUBLE AS p0, texts[2]::DOUBLE AS p1, texts[3]::DOUBLE AS p2, texts[4]::DOUBLE AS p3
FROM written
