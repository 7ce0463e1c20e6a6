SELECT * FROM ({listing_type_effect}) e ORDER BY avg_rating DESC NULLS LAST, listing_type ASC NULLS LAST
