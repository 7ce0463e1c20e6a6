-- Shared CTEs: the landed listings as bronze, then both silver tables.
-- DuckDB dialect.  Trim is spaces only; rounding of means is done on integers
-- (ratings times ten) so no value goes through a double.
bronze AS (
  SELECT l.* EXCLUDE (landed_at), (SELECT max(landed_at) FROM listings_raw) AS ingested_at
  FROM listings_raw l
),
parsed AS (
  SELECT *,
    trim(replace(rate, '/5', ''), ' ') AS _rate_text,
    replace(trim(approx_cost_for_two, ' '), ',', '') AS _cost_text
  FROM bronze
),
typed AS (
  SELECT *,
    CASE WHEN regexp_full_match(_rate_text, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')
         THEN TRY_CAST(_rate_text AS DECIMAL(3,1)) END AS _rating,
    CASE WHEN regexp_full_match(_cost_text, '[+-]?[0-9]+')
         THEN TRY_CAST(_cost_text AS INTEGER) END AS _cost
  FROM parsed
),
listings AS (
  SELECT substr(trim(name, ' '), 1, 300) AS restaurant_name,
         substr(trim(address, ' '), 1, 500) AS address,
         substr(trim(listed_in_type, ' '), 1, 100) AS listing_type,
         substr(trim(listed_in_city, ' '), 1, 100) AS city,
         _rating AS rating, votes, _cost AS cost_for_two,
         CASE WHEN lower(trim(online_order, ' ')) = 'yes' THEN 1 ELSE 0 END AS has_online_order,
         CASE WHEN lower(trim(book_table, ' ')) = 'yes' THEN 1 ELSE 0 END AS has_table_booking,
         ingested_at
  FROM typed
  WHERE coalesce(trim(name, ' ') <> '', false)
),
cleaned AS (
  SELECT substr(trim(name, ' '), 1, 300) AS restaurant_name,
         substr(trim(address, ' '), 1, 500) AS address,
         substr(trim(location, ' '), 1, 200) AS location,
         substr(trim(listed_in_city, ' '), 1, 100) AS city,
         substr(trim(listed_in_type, ' '), 1, 100) AS listing_type,
         substr(trim(rest_type, ' '), 1, 200) AS restaurant_type,
         CASE WHEN lower(trim(online_order, ' ')) = 'yes' THEN 1 ELSE 0 END AS has_online_order,
         CASE WHEN lower(trim(book_table, ' ')) = 'yes' THEN 1 ELSE 0 END AS has_table_booking,
         _rating AS rating, votes, _cost AS cost_for_two,
         substr(trim(cuisines, ' '), 1, 500) AS cuisines_all,
         substr(trim(split_part(cuisines, ',', 1), ' '), 1, 100) AS primary_cuisine,
         substr(trim(dish_liked, ' '), 1, 1000) AS dish_liked,
         url, ingested_at, source_file
  FROM typed
  WHERE coalesce(trim(name, ' ') <> '', false)
),
ranked AS (
  SELECT *, row_number() OVER (
      PARTITION BY lower(rtrim(restaurant_name, ' ')), lower(rtrim(address, ' '))
      ORDER BY votes DESC NULLS LAST, rating DESC NULLS LAST, url ASC NULLS LAST, city ASC NULLS LAST,
               listing_type ASC NULLS LAST, restaurant_name ASC NULLS LAST, address ASC NULLS LAST,
               location ASC NULLS LAST, restaurant_type ASC NULLS LAST, has_online_order ASC NULLS LAST,
               has_table_booking ASC NULLS LAST, cost_for_two ASC NULLS LAST, cuisines_all ASC NULLS LAST,
               primary_cuisine ASC NULLS LAST, dish_liked ASC NULLS LAST) AS _rank
  FROM cleaned
),
restaurants AS (
  SELECT restaurant_name, address, location, city, listing_type, restaurant_type, has_online_order,
         has_table_booking, rating, votes, cost_for_two, cuisines_all, primary_cuisine, dish_liked, url,
         ingested_at,
         CASE WHEN cost_for_two IS NULL THEN 'Unknown' WHEN cost_for_two < 300 THEN 'Budget'
              WHEN cost_for_two < 700 THEN 'Mid' WHEN cost_for_two < 1500 THEN 'Premium' ELSE 'Luxury' END AS price_tier,
         CASE WHEN rating IS NULL THEN 'Unrated' WHEN rating >= 4.5 THEN 'Excellent' WHEN rating >= 4.0 THEN 'Very Good'
              WHEN rating >= 3.5 THEN 'Good' WHEN rating >= 3.0 THEN 'Average' ELSE 'Poor' END AS rating_segment,
         CAST(round(rating * 10) AS BIGINT) AS _r10
  FROM ranked WHERE _rank = 1
)
