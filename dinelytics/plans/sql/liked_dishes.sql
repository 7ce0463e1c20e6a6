, dishes AS (
  SELECT DISTINCT restaurant_name, address, primary_cuisine, _r10, unnest(list_transform(split(dish_liked, ','), lambda d: lower(trim(d, ' ')))) AS dish
  FROM restaurants WHERE primary_cuisine <> ''
),
cuisines AS (SELECT primary_cuisine, sum(_r10) AS ratings, count(_r10) AS rated FROM restaurants GROUP BY primary_cuisine)
SELECT d.primary_cuisine, dish, count(*) AS restaurants, CAST((20 * sum(_r10) + count(_r10)) // (2 * count(_r10)) * 0.01 AS DECIMAL(3,2)) AS avg_rating,
       CAST(round(CAST(sum(_r10) * any_value(c.rated) - any_value(c.ratings) * count(_r10) AS DECIMAL(38,12)) / (10 * count(_r10) * any_value(c.rated)), 2) AS DECIMAL(4,2)) AS rating_vs_cuisine
FROM dishes d JOIN cuisines c USING (primary_cuisine)
WHERE dish <> '' GROUP BY d.primary_cuisine, dish HAVING count(_r10) >= 5
