SELECT field, value, any_value(CASE WHEN lower(trim(value, ' ')) = 'yes' THEN 1 ELSE 0 END) AS flag,
       CAST(count(*) AS BIGINT) AS listings
FROM (SELECT 'online_order' AS field, online_order AS value FROM bronze
      UNION ALL SELECT 'book_table', book_table FROM bronze) v
GROUP BY field, value
