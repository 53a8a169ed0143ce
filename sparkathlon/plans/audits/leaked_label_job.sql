WITH contacts AS (
    SELECT contact_id, split, deposit,
           struct_pack(age, balance, duration_s, campaign_calls, earlier_calls, job, education, contact_kind,
                       contact_month, housing, call_time, lead_score) AS content
    FROM bank_contacts
)
SELECT t.contact_id, count(v.contact_id) AS matches, min(v.contact_id) AS matched_contact_id,
       first(v.deposit ORDER BY v.contact_id) AS deposit
FROM contacts t
LEFT JOIN (SELECT * FROM contacts WHERE split = 'valid') v ON t.content IS NOT DISTINCT FROM v.content
WHERE t.split = 'test'
GROUP BY t.contact_id
