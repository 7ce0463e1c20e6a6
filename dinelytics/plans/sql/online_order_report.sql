SELECT * FROM ({online_order_effect}) e
WHERE price_tier <> 'Unknown'
ORDER BY price_tier, has_online_order
