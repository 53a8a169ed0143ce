WITH contacts AS (SELECT * REPLACE (if(isnan(balance), NULL, balance) AS balance) FROM bank_contacts),
train AS (SELECT * FROM contacts WHERE split = 'train'),
cohort AS (
    SELECT count(*) AS contacts, count(*) FILTER (age >= 75) AS seniors, avg(duration_s) AS mean_duration,
           quantile_cont(balance, [0.25, 0.5, 0.75]) AS quartiles
    FROM train
),
answers AS (
    SELECT 1 AS first_subtask, 'GLOBAL' AS datapoint_id, [contacts, seniors, mean_duration]::DOUBLE[] AS figures
    FROM cohort
    UNION ALL
    SELECT 4, t.contact_id::VARCHAR, [
        (SELECT count(*) FROM train WHERE age = t.age),
        (SELECT coalesce(100 * avg((housing IS TRUE)::INT), 0) FROM train WHERE age = t.age),
        abs(t.duration_s - mean_duration),
        (SELECT count(*) FROM train WHERE balance >= t.balance),
        (t.balance > quartiles[2])::INT,
        1 + (quartiles[1] < t.balance)::INT + (quartiles[2] < t.balance)::INT + (quartiles[3] < t.balance)::INT
    ]::DOUBLE[]
    FROM contacts t, cohort
    WHERE t.split = 'test'
)
SELECT (first_subtask + generate_subscripts(figures, 1) - 1)::INT AS subtask_id, datapoint_id, unnest(figures) AS answer
FROM answers
