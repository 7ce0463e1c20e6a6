SELECT rate, any_value(_rating) AS rating, CAST(count(*) AS BIGINT) AS listings
FROM typed GROUP BY rate
