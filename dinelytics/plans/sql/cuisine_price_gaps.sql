, tiers AS (
  SELECT location, primary_cuisine, price_tier, count(*) AS supply, CAST(sum(votes) AS BIGINT) AS demand_signal,
         CAST(sum(count(*)) OVER (PARTITION BY location, primary_cuisine) AS BIGINT) AS cuisine_supply
  FROM restaurants WHERE primary_cuisine <> '' AND price_tier <> 'Unknown' GROUP BY location, primary_cuisine, price_tier
)
SELECT location, primary_cuisine, price_tier, supply, demand_signal, demand_signal // supply AS votes_per_restaurant, cuisine_supply
FROM tiers WHERE supply BETWEEN 2 AND 5 AND demand_signal >= 1000
