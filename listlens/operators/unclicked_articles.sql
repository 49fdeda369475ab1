WITH keys AS (
  SELECT DISTINCT regexp_replace(lower(trim(split_part(url, '?', 1), '/')), '^https?://(www[.])?', '') AS k
  FROM placements WHERE url IS NOT NULL
)
SELECT post_id, article_url, categories, published_date FROM articles
WHERE (published_date IS NULL OR CAST(published_date AS DATE) < DATE '2026-05-22')
  AND (article_url IS NULL OR regexp_replace(lower(trim(split_part(article_url, '?', 1), '/')), '^https?://(www[.])?', '')
       NOT IN (SELECT k FROM keys))
ORDER BY published_date DESC NULLS LAST, post_id
