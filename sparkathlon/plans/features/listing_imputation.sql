WITH train AS (SELECT * FROM car_listings WHERE split = 'train'),
usual AS (
    SELECT fuel_type, body_type, gearbox FROM train WHERE fuel_type || body_type || gearbox IS NOT NULL
    GROUP BY 1, 2, 3 ORDER BY count(*) DESC, 1, 2, 3 LIMIT 1
)
SELECT listing_id, coalesce(power_hp, (SELECT median(power_hp::DOUBLE) FROM train)) AS power_hp,
       coalesce(mileage_km, (SELECT avg(mileage_km) FROM train)) AS mileage_km,
       coalesce(colour, (
           SELECT colour FROM train WHERE colour IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1
       )) AS colour,
       coalesce(fuel_type, (SELECT fuel_type FROM usual)) AS fuel_type,
       coalesce(body_type, (SELECT body_type FROM usual)) AS body_type,
       coalesce(gearbox, (SELECT gearbox FROM usual)) AS gearbox,
       [power_hp IS NULL, mileage_km IS NULL, colour IS NULL, fuel_type IS NULL, body_type IS NULL,
        gearbox IS NULL]::INT[] AS was_null
FROM car_listings
