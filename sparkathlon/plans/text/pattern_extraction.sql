SELECT post_id,
       list_position(['A', 'B', 'C', 'D'], regexp_extract(text, 'Answer:[\t-\r ]*([A-D])', 1)) - 1 AS choice,
       [regexp_extract_all(pair, '-?[0-9]+')::BIGINT[]
        FOR pair IN regexp_extract_all(text, '\(-?[0-9]{1,18},[\t-\r ]*-?[0-9]{1,18}\)')] AS points,
       text || if(contains(text, '🔥'), ' hot', '') || if(contains(text, '👀'), ' look', '')
            || if(contains(text, '🍰'), ' easy', '') AS expanded
FROM (SELECT post_id, coalesce(body, '') AS text FROM posts)
