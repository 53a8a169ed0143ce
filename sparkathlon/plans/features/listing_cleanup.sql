WITH checked AS (
    SELECT *, regexp_full_match(mot_till, '[0-9]{2}/[0-9]{4}') AS has_date,
           coalesce(regexp_full_match(engine_size, '[0-9][,.][0-9]L'), false) AS has_litres,
           (15 - list_count([model_year, mileage_km, power_hp, seats]) - list_count(
               [title, place, engine_size, fuel_type, body_type, gearbox, colour, drive, doors, mot_till, extras]
           ))::INT AS null_cells
    FROM car_listings
)
SELECT listing_id, regexp_extract_all(title, '[^\t-\r\x{85}\pZ]+')[1] AS make, string_split(place, ',')[1] AS town,
       if(has_date, mot_till[1:2]::INT, NULL) AS mot_month, if(has_date, mot_till[4:7]::INT, NULL) AS mot_year,
       if(has_litres, (engine_size[1] || '.' || engine_size[3])::DOUBLE, 0) AS litres,
       if(engine_size = 'Electric', 1, 0) AS electric,
       CASE doors WHEN '4 - 5 doors' THEN 4.5 WHEN '2 - 3 doors' THEN 2.5 WHEN '6 doors' THEN 6 END::DOUBLE
           AS door_count,
       coalesce(colour, 'NOINFO') AS colour, null_cells, null_cells > 7 OR NOT (has_litres OR electric = 1) AS abnormal
FROM checked
