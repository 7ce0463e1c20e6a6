SELECT * FROM ({market_gaps}) m
ORDER BY votes_per_restaurant DESC NULLS LAST, location ASC NULLS LAST, primary_cuisine ASC NULLS LAST
LIMIT 10
