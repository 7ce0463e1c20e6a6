{states},
spans AS (
  SELECT name_key, address_key, min(scrape_date) AS first_date, max(scrape_date) AS last_date,
         arg_max(votes, scrape_date) - arg_min(votes, scrape_date) AS gain
  FROM states WHERE votes IS NOT NULL GROUP BY name_key, address_key HAVING count(*) > 1
)
SELECT location, primary_cuisine, count(*) AS restaurants, CAST(sum(gain) AS BIGINT) AS votes_gained,
       CAST(round(CAST(7 * sum(gain) AS DECIMAL(30,10)) / sum(last_date - first_date), 2) AS DECIMAL(20,2)) AS weekly_votes
FROM spans s JOIN restaurants r
  ON lower(rtrim(r.restaurant_name, ' ')) = s.name_key AND lower(rtrim(r.address, ' ')) IS NOT DISTINCT FROM s.address_key
WHERE primary_cuisine <> '' GROUP BY location, primary_cuisine HAVING count(*) >= 2
