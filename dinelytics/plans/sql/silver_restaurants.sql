SELECT * EXCLUDE (_r10) FROM restaurants
