SELECT split, count(*) AS listings, avg(abs(price - guide_price)) AS mae, avg((price - guide_price) ^ 2) AS mse,
       sqrt(mse) AS rmse, 1 - mse / nullif(var_pop(price), 0) AS r2,
       50 * (coalesce(abs(nullif(corr(price, guide_price), 'nan'::DOUBLE)), 0) + greatest(r2, 0)) AS blend,
       sum(CASE floor(abs(price - guide_price) / 1000)
               WHEN 0 THEN 1 WHEN 1 THEN 1 WHEN 2 THEN 0.5 WHEN 3 THEN 0.25 ELSE 0 END)::DOUBLE AS points
FROM car_listings
WHERE isfinite(price) AND isfinite(guide_price) AND price > 0
GROUP BY split
