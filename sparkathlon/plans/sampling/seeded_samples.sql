WITH pings AS (SELECT DISTINCT ping_id, vehicle_id, vehicle_type, md5(ping_id || '42') AS hash FROM vehicle_positions)
SELECT 'fixed_size' AS sample_name, ping_id, 0 AS copy_no, vehicle_id, vehicle_type
FROM pings QUALIFY row_number() OVER (ORDER BY hash, ping_id) <= 10000
UNION ALL
SELECT 'per_class', ping_id, 0, vehicle_id, vehicle_type
FROM pings
QUALIFY row_number() OVER (PARTITION BY vehicle_type ORDER BY hash, ping_id)
    <= ceil(count(*) OVER (PARTITION BY vehicle_type) / 10)
UNION ALL
SELECT 'by_chance', ping_id, unnest([0, 1, 2]), vehicle_id, vehicle_type
FROM pings WHERE ('0x' || hash[1:8])::BIGINT < 0.01 * 2 ^ 32
