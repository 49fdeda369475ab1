WITH keys AS (
  SELECT DISTINCT regexp_replace(lower(trim(split_part(article_url, '?', 1), '/')), '^https?://(www[.])?', '') AS k
  FROM articles WHERE article_url IS NOT NULL
)
SELECT article_title, url, issue_name, issue_date, type, unique_clicks FROM placements
WHERE lower(COALESCE(type, '')) NOT IN ('games', 'waitlist')
  AND (url IS NULL OR regexp_replace(lower(trim(split_part(url, '?', 1), '/')), '^https?://(www[.])?', '')
       NOT IN (SELECT k FROM keys))
ORDER BY unique_clicks DESC NULLS LAST, article_title NULLS LAST, issue_date NULLS LAST, url NULLS LAST
LIMIT 100
