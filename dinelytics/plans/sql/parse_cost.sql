SELECT approx_cost_for_two AS raw_cost, any_value(_cost) AS cost_for_two,
       any_value(CASE WHEN _cost IS NULL THEN 'Unknown' WHEN _cost < 300 THEN 'Budget' WHEN _cost < 700 THEN 'Mid'
                      WHEN _cost < 1500 THEN 'Premium' ELSE 'Luxury' END) AS price_tier,
       CAST(count(*) AS BIGINT) AS listings
FROM typed GROUP BY approx_cost_for_two
