, chains AS (
  SELECT lower(rtrim(restaurant_name, ' ')) AS name_key, min(restaurant_name) AS restaurant_name, count(*) AS outlets,
         coalesce(list_sort(list(DISTINCT location) FILTER (location IS NOT NULL)), []) AS localities,
         CAST((20 * sum(_r10) + count(_r10)) // (2 * count(_r10)) * 0.01 AS DECIMAL(3,2)) AS avg_rating
  FROM restaurants WHERE address <> '' GROUP BY name_key HAVING count(*) >= 2
),
listed AS (SELECT lower(rtrim(restaurant_name, ' ')) AS name_key, count(*) AS n FROM listings GROUP BY name_key)
SELECT restaurant_name, outlets, localities, avg_rating,
       CAST((200000 * n + (SELECT count(*) FROM listings)) // (2 * (SELECT count(*) FROM listings)) * 0.001 AS DECIMAL(6,3)) AS listing_share_pct
FROM chains JOIN listed USING (name_key)
