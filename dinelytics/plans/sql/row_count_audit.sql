SELECT 'bronze.listings_raw' AS tbl, CAST(count(*) AS BIGINT) AS rows FROM listings_raw
UNION ALL SELECT 'silver.restaurants', CAST(count(*) AS BIGINT) FROM restaurants
UNION ALL SELECT 'silver.restaurant_listings', CAST(count(*) AS BIGINT) FROM listings
