, current AS (
  SELECT * FROM dated_reviews QUALIFY row_number() OVER (
    PARTITION BY review_id ORDER BY updated_at DESC, url DESC NULLS LAST, posted_at DESC, stars DESC NULLS LAST, review_text DESC NULLS LAST) = 1
),
weeks AS (SELECT url, CAST(date_trunc('week', posted_at) AS DATE) AS week, count(*) AS n, sum(stars) AS s, count(stars) AS c FROM current GROUP BY ALL),
others AS (SELECT (max(week) - min(week)) // 7 AS others FROM weeks),
pages AS (SELECT url, sum(n) AS n, coalesce(sum(s), 0) AS s, sum(c) AS c FROM weeks GROUP BY url)
SELECT w.url, week, w.n AS n_reviews,
       CAST(CASE WHEN others = 0 THEN 0 ELSE round(CAST(p.n - w.n AS DECIMAL(30,10)) / others, 2) END AS DECIMAL(12,2)) AS usual_reviews,
       CAST(CASE WHEN w.c > 0 THEN round(CAST(w.s AS DECIMAL(30,10)) / w.c, 2) END AS DECIMAL(3,2)) AS avg_stars,
       CAST(CASE WHEN p.c > w.c THEN round(CAST(p.s - coalesce(w.s, 0) AS DECIMAL(30,10)) / (p.c - w.c), 2) END AS DECIMAL(3,2)) AS other_avg_stars
FROM weeks w JOIN pages p USING (url), others
WHERE w.n >= 5 AND w.n * others >= 3 * (p.n - w.n)
