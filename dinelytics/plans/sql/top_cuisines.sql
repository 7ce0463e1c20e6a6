SELECT primary_cuisine, CAST(sum(restaurant_count) AS BIGINT) AS total_restaurants
FROM ({city_cuisine_performance}) c
GROUP BY primary_cuisine
ORDER BY total_restaurants DESC, primary_cuisine ASC NULLS LAST
LIMIT 10
