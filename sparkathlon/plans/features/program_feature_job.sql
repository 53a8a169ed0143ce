WITH pieces AS (
    SELECT reading_id, (generate_subscripts(parts, 1) - 1)::INT AS position,
           regexp_extract_all(unnest(parts), '[^\t-\r ]+') AS words
    FROM (SELECT reading_id, string_split(control_program, ';') AS parts FROM sensor_readings)
),
operations AS (
    SELECT reading_id, position, words[1] AS opcode, (len(words) - 1)::INT AS arity,
           opcode || '_' || arity AS operation_name, try_cast(words[2:] AS INT[])::DOUBLE[] AS operands
    FROM pieces
    WHERE starts_with(words[1], 'OP') AND len([w FOR w IN words[2:] IF NOT regexp_full_match(w, '-?[0-9]{1,9}')]) = 0
)
SELECT reading_id, position, operation_name, (dense_rank() OVER (ORDER BY operation_name) - 1)::INT AS operation_code,
       operands || [if(x = 0, 0, 1 / x) FOR x IN operands] AS features, known_arities
FROM operations
JOIN (SELECT opcode, list(DISTINCT arity ORDER BY arity) AS known_arities FROM operations GROUP BY 1) USING (opcode)
