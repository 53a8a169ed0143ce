WITH stops AS (
    SELECT sample_id, model_text,
           CASE WHEN format_name = 'json' THEN '}' WHEN format_name = 'xml' THEN '</record>'
                WHEN format_name IN ('yaml', 'csv', 'toml') THEN chr(10) || '<|' END AS own_stop
    FROM format_samples
),
found AS (
    SELECT *, [s FOR s IN [own_stop, '<|user|>', '<|assistant|>']
               IF own_stop IS NOT NULL AND contains(model_text, s)][1] AS stop
    FROM stops
),
stopped AS (SELECT *, coalesce(left(model_text, strpos(model_text, stop) - 1) || stop, model_text) AS text FROM found)
SELECT sample_id,
       regexp_replace(split_part(split_part(text, 'user', 1), 'assistant', 1) || left(text, 0),
                      '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g') AS reply,
       (length(model_text) - length(reply))::INT AS removed_chars
FROM stopped
