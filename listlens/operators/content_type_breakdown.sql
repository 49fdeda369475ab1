WITH ac AS (
  SELECT *, regexp_replace(lower(trim(split_part(url, '?', 1), '/')), '^https?://(www[.])?', '') AS k
  FROM placements WHERE lower(COALESCE(type, '')) NOT IN ('games', 'waitlist')
), wa AS (
  SELECT DISTINCT regexp_replace(lower(trim(split_part(article_url, '?', 1), '/')), '^https?://(www[.])?', '') AS k
  FROM articles WHERE published_date IS NULL OR CAST(published_date AS DATE) < DATE '2026-05-22'
), d AS (SELECT ac.* FROM ac JOIN wa ON ac.k = wa.k)
SELECT COALESCE(NULLIF(lower(trim(type)), ''), 'unknown') AS type_label, count(*) AS placements,
       sum(COALESCE(unique_clicks, 0)) AS unique_clicks, sum(COALESCE(non_unique_clicks, 0)) AS total_clicks,
       ((20 * sum(COALESCE(unique_clicks, 0)) + count(*)) // (2 * count(*))) / 10.0 AS avg_unique
FROM d GROUP BY 1 ORDER BY unique_clicks DESC, type_label
