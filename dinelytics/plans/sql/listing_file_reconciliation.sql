SELECT coalesce(a.source_file, l.source_file) AS source_file,
       CAST(coalesce(a.announcements, 0) AS BIGINT) AS announcements,
       CAST(a.declared_rows AS BIGINT) AS declared_rows,
       CAST(coalesce(l.loaded_rows, 0) AS BIGINT) AS loaded_rows,
       CASE WHEN a.first_landing IS NULL THEN l.first_landing WHEN l.first_landing IS NULL THEN a.first_landing
            ELSE least(a.first_landing, l.first_landing) END AS landed_at,
       CASE WHEN coalesce(a.announcements, 0) > 0 AND coalesce(l.loaded_rows, 0) = 0 THEN 'missing'
            WHEN coalesce(l.loaded_rows, 0) > 0 AND coalesce(a.announcements, 0) = 0 THEN 'unannounced'
            WHEN a.declared_rows IS DISTINCT FROM coalesce(l.loaded_rows, 0) THEN 'mismatch'
            ELSE 'ok' END AS status
FROM (SELECT source_file, count(*) AS announcements, max(declared_rows) AS declared_rows, min(landed_at) AS first_landing
      FROM listing_files GROUP BY source_file) a
FULL OUTER JOIN (SELECT source_file, count(*) AS loaded_rows, min(landed_at) AS first_landing
                 FROM listings_raw GROUP BY source_file) l
  ON a.source_file = l.source_file
