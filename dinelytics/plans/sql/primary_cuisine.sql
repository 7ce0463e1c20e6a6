SELECT cuisines, any_value(substr(trim(split_part(cuisines, ',', 1), ' '), 1, 100)) AS primary_cuisine,
       CAST(count(*) AS BIGINT) AS listings
FROM bronze GROUP BY cuisines
