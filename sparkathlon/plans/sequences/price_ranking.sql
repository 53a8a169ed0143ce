SELECT listing_id, row_number() OVER (ORDER BY guide_price DESC, listing_id) AS price_rank,
       row_number() OVER (ORDER BY listing_id) - 1 AS row_no,
       body_type IS NOT NULL AND row_number() OVER (PARTITION BY body_type ORDER BY guide_price DESC, listing_id) = 1
           AS best_of_body,
       guide_price > quantile_cont(guide_price, 0.75) OVER () AS above_upper_quartile
FROM car_listings
WHERE isfinite(guide_price)
