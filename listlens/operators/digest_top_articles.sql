WITH g AS (
  SELECT lower(trim(type)) AS type, article_title, url, issue_name, issue_date,
         sum(unique_clicks) AS unique_clicks, sum(non_unique_clicks) AS total_clicks
  FROM placements
  WHERE issue_date >= DATE '2026-05-11' AND issue_date < DATE '2026-05-18'
    AND lower(trim(type)) IN ('editorial', 'sponsor', 'immersion')
  GROUP BY ALL
), t AS (
  SELECT * FROM g ORDER BY unique_clicks DESC NULLS LAST, type NULLS LAST, article_title NULLS LAST, url NULLS LAST LIMIT 200
)
SELECT type, CAST(row_number() OVER (PARTITION BY type ORDER BY unique_clicks DESC NULLS LAST, type NULLS LAST,
                                     article_title NULLS LAST, url NULLS LAST) AS INTEGER) AS rank,
       COALESCE(article_title, '') AS title, COALESCE(url, '') AS url, COALESCE(issue_name, '') AS issue_name,
       issue_date, unique_clicks, total_clicks
FROM t ORDER BY type, rank
