WITH cells AS (
    SELECT deposit, unnest(['job', 'education', 'age_band']) AS factor,
           unnest([job, education,
                   CASE WHEN age < 30 THEN 'Young' WHEN age < 60 THEN 'Adult' WHEN age >= 60 THEN 'Senior' END]) AS name
    FROM bank_contacts
    WHERE deposit IN (0, 1)
)
SELECT factor, is_total, if(is_total, 'All', name) AS category, count(*) FILTER (deposit = 1) AS positives,
       count(*) FILTER (deposit = 0) AS negatives, avg(deposit) AS positive_rate
FROM cells, (VALUES (false), (true)) v(is_total)
WHERE is_total OR name IS NOT NULL
GROUP BY ALL
