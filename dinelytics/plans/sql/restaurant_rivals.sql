, competing AS (
  SELECT restaurant_name, address, location, price_tier, rating, _r10, row_number() OVER () AS id,
         list_filter(list_distinct(list_transform(string_split(cuisines_all, ','), lambda c: lower(trim(c, ' ')))), lambda c: c <> '') AS menu
  FROM restaurants WHERE location IS NOT NULL AND price_tier <> 'Unknown'
)
SELECT a.restaurant_name, a.address, a.location, a.price_tier, a.rating,
       count(b.id) AS rivals,
       CASE WHEN a.rating IS NOT NULL THEN count(*) FILTER (b.rating > a.rating) END AS better_rated,
       CAST(((20 * sum(b._r10) + count(b._r10)) // (2 * count(b._r10))) / 100 AS DECIMAL(3,2)) AS rivals_avg_rating
FROM competing a LEFT JOIN competing b
  ON a.location = b.location AND a.price_tier = b.price_tier AND a.id <> b.id AND list_has_any(a.menu, b.menu)
WHERE len(a.menu) > 0
GROUP BY a.id, a.restaurant_name, a.address, a.location, a.price_tier, a.rating
