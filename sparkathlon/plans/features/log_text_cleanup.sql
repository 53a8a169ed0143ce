WITH titles AS (
    SELECT *, [w FOR w IN regexp_extract_all(alert_title, '[^\t-\r\x{85}\pZ]+') IF NOT starts_with(w, 'srv_')] AS kept
    FROM sensor_readings
)
SELECT reading_id, lower(if(len(kept) = 0, '', array_to_string(kept, ' '))) AS clean_title,
       lower(regexp_replace(replace(system_log, chr(10), ' '), '(?s)\[.*?(\]|$)', '', 'g')) AS clean_log
FROM titles
