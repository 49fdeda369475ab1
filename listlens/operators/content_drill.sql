WITH ac AS (
  SELECT *, regexp_replace(lower(trim(split_part(url, '?', 1), '/')), '^https?://(www[.])?', '') AS k
  FROM placements WHERE lower(COALESCE(type, '')) NOT IN ('games', 'waitlist')
), wa AS (
  SELECT DISTINCT ON (k) k,
         COALESCE(NULLIF(trim(categories), ''), 'Uncategorized') AS categories,
         COALESCE(NULLIF(trim(tags), ''), '') AS tags,
         COALESCE(NULLIF(trim(written_by), ''), 'Unknown') AS written_by
  FROM (SELECT *, regexp_replace(lower(trim(split_part(article_url, '?', 1), '/')), '^https?://(www[.])?', '') AS k
        FROM articles WHERE published_date IS NULL OR CAST(published_date AS DATE) < DATE '2026-05-22')
  ORDER BY k, modified_date DESC NULLS LAST, post_id
)
SELECT COALESCE(NULLIF(ac.article_title, ''), 'Unknown') AS title, COALESCE(ac.url, '') AS url,
       COALESCE(ac.issue_name, '') AS issue_name, ac.issue_date, ac.type,
       COALESCE(ac.unique_clicks, 0) AS unique_clicks, COALESCE(ac.non_unique_clicks, 0) AS total_clicks,
       COALESCE(ac.story_position, 0) AS story_position, COALESCE(ac.position_category, '') AS position_category,
       wa.categories, wa.tags, wa.written_by
FROM ac JOIN wa ON ac.k = wa.k
