WITH listed AS (
    SELECT *, [trim(e, ' ') FOR e IN string_split(coalesce(extras, ''), ',') IF trim(e, ' ') <> ''] AS entries
    FROM car_listings
),
bodies AS (
    SELECT coalesce(list(DISTINCT body_type ORDER BY body_type)[2:], []) AS body_types
    FROM car_listings WHERE split = 'train' AND body_type IS NOT NULL
),
known AS (
    SELECT coalesce(list(DISTINCT entry ORDER BY entry), []) AS vocabulary
    FROM (SELECT unnest(entries) AS entry FROM listed)
)
SELECT listing_id, [if(body_type = b, 1, 0) FOR b IN body_types] AS body_flags,
       [if(list_contains(entries, e), 1, 0) FOR e IN vocabulary] AS extra_flags,
       [if(contains(extras, e), 1, 0) FOR e IN vocabulary] AS extra_substring_flags,
       len([e FOR e IN ['Alarm', 'Camera', 'Lane assist', 'Parking sensors'] IF list_contains(entries, e)])
           / nullif(len(entries), 0) AS safety_share
FROM listed, bodies, known
