WITH contacts AS (SELECT * REPLACE (if(isnan(balance), NULL, balance) AS balance) FROM bank_contacts),
learned AS (
    SELECT avg(balance) AS mean, stddev_pop(balance) AS deviation, stddev_samp(balance) AS sample_deviation,
           min(balance) AS low, max(balance) AS high
    FROM contacts
    WHERE split = 'train'
)
SELECT contact_id, (balance - mean) / if(deviation = 0, 1, deviation) AS balance_z,
       (balance - mean) / (sample_deviation + 1e-6) AS balance_z_sample,
       (balance - low) / if(high = low, 1, high - low) AS balance_unit,
       if(duration_s >= 0, log10(100 * duration_s::DOUBLE + 1), NULL) AS duration_log,
       if(duration_s >= 0, sqrt(duration_s), NULL) AS duration_root, age - min(age) OVER () AS age_shifted
FROM contacts, learned
