WITH sounds AS (
    SELECT reading_id, coalesce(resonance_str, '') AS text,
           regexp_replace(text, 'echo|fail|kzz|void|bzz|err|null|zrr', '<cut>\0<cut>', 'g') AS marked
    FROM sensor_readings
)
SELECT reading_id,
       coalesce(array_to_string([piece FOR piece IN string_split(marked, '<cut>') IF piece <> ''], ' '), '')
           AS segmented,
       marked = text AS no_keyword,
       [coalesce(array_to_string([substr(text, i, n) FOR i IN range(1, length(text) + 1, n)], ' '), '')
        FOR n IN [1, 2, 3, 4]] AS chunks
FROM sounds
