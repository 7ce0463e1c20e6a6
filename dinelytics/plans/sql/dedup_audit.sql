SELECT (SELECT CAST(count(*) AS BIGINT) FROM listings_raw) AS raw_rows,
       (SELECT CAST(count(*) AS BIGINT) FROM listings) AS named_rows,
       (SELECT CAST(count(*) AS BIGINT) FROM restaurants) AS restaurants,
       (SELECT CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT restaurant_name, address FROM listings) p) AS exact_pairs,
       CAST(CAST((SELECT (200 * count(*)) FROM listings) + (SELECT count(*) FROM restaurants) AS BIGINT)
            // (2 * (SELECT count(*) FROM restaurants)) * 0.01 AS DECIMAL(6,2)) AS listings_per_restaurant
