-- Shared CTEs: each restaurant's best listing of each scrape date.
, file_dates AS (
  SELECT l.source_file, coalesce(min(f.snapshot_date), CAST(min(l.landed_at) AS DATE)) AS scrape_date
  FROM (SELECT source_file, min(landed_at) AS landed_at FROM listings_raw GROUP BY source_file) l
  LEFT JOIN listing_files f ON f.source_file = l.source_file
  GROUP BY l.source_file
),
dated AS (
  SELECT c.*, d.scrape_date, lower(rtrim(restaurant_name, ' ')) AS name_key, lower(rtrim(address, ' ')) AS address_key,
         row_number() OVER (
           PARTITION BY lower(rtrim(restaurant_name, ' ')), lower(rtrim(address, ' ')), scrape_date
           ORDER BY votes DESC NULLS LAST, rating DESC NULLS LAST, url, city, listing_type, restaurant_name, address,
                    location, restaurant_type, has_online_order, has_table_booking, cost_for_two) AS place
  FROM cleaned c JOIN file_dates d USING (source_file)
),
states AS (SELECT * FROM dated WHERE place = 1)
