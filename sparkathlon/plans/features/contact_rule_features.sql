WITH derived AS (
    SELECT *, coalesce(campaign_calls, 0)::BIGINT + coalesce(earlier_calls, 0) AS total_calls,
           if(duration_s > 300, 2, 0) + if(earlier_calls > 0, 2, 0) + if(balance > 1500 AND NOT isnan(balance), 1, 0)
               + if(age >= 60, 1, 0) - if(housing, 1, 0) AS rule_score,
           if(regexp_full_match(call_time, '([01][0-9]|2[0-3]):[0-5][0-9]'),
              call_time[1:2]::INT * 60 + call_time[4:5]::INT, NULL) AS start_minute,
           start_minute + floor(duration_s / 60)::BIGINT AS end_minute
    FROM bank_contacts
)
SELECT contact_id, total_calls, duration_s / nullif(total_calls, 0) AS seconds_per_call,
       if(contact_kind = 'unknown', 'cellular', contact_kind) AS channel, rule_score, rule_score >= 3 AS promising,
       start_minute, 'hour_' || (start_minute + 59) // 60 AS start_bucket,
       'hour_' || if(end_minute = 1440, 24, ((end_minute % 1440 + 1440) % 1440 + 59) // 60) AS end_bucket
FROM derived
