{states},
marked AS (
  SELECT *, (rating, cost_for_two, has_online_order, has_table_booking) IS DISTINCT FROM
              lag((rating, cost_for_two, has_online_order, has_table_booking)) OVER w OR row_number() OVER w = 1 AS starts
  FROM states WINDOW w AS (PARTITION BY name_key, address_key ORDER BY scrape_date)
),
numbered AS (
  SELECT *, sum(CAST(starts AS INT)) OVER (PARTITION BY name_key, address_key ORDER BY scrape_date) AS run FROM marked
),
runs AS (
  SELECT name_key, address_key, run, arg_min(restaurant_name, scrape_date) AS restaurant_name, min(scrape_date) AS valid_from,
         any_value(rating) AS rating, any_value(cost_for_two) AS cost_for_two,
         any_value(has_online_order) AS has_online_order, any_value(has_table_booking) AS has_table_booking,
         max(scrape_date) AS last_date
  FROM numbered GROUP BY name_key, address_key, run
)
SELECT r.restaurant_name, f.address, r.rating, r.cost_for_two, r.has_online_order, r.has_table_booking, l.votes, r.valid_from,
       lead(r.valid_from) OVER (PARTITION BY r.name_key, r.address_key ORDER BY r.run) AS valid_to
FROM runs r
JOIN states f ON f.name_key = r.name_key AND f.address_key IS NOT DISTINCT FROM r.address_key AND f.scrape_date = r.valid_from
JOIN states l ON l.name_key = r.name_key AND l.address_key IS NOT DISTINCT FROM r.address_key AND l.scrape_date = r.last_date
