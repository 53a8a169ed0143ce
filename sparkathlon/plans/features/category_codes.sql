WITH jobs AS (
    SELECT job, count(*) AS contacts, min(contact_id) AS first_id
    FROM bank_contacts WHERE split = 'train' AND job IS NOT NULL GROUP BY job HAVING count(*) >= 31
)
SELECT job, contacts, (row_number() OVER (ORDER BY job) - 1)::INT AS sorted_code,
       (row_number() OVER (ORDER BY first_id) - 1)::INT AS first_seen_code,
       (row_number() OVER (ORDER BY contacts DESC, job) - 1)::INT AS frequency_code,
       sum(contacts) OVER () / (count(*) OVER () * contacts) AS balanced_weight,
       count(*) OVER () / contacts / sum(1 / contacts) OVER () AS normalised_weight
FROM jobs
