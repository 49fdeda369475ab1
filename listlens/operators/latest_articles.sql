SELECT DISTINCT ON (url_key) url_key, post_id,
       COALESCE(NULLIF(trim(categories), ''), 'Uncategorized') AS categories,
       COALESCE(NULLIF(trim(tags), ''), '') AS tags,
       COALESCE(NULLIF(trim(written_by), ''), 'Unknown') AS written_by
FROM (SELECT *, regexp_replace(lower(trim(split_part(article_url, '?', 1), '/')), '^https?://(www[.])?', '') AS url_key
      FROM articles WHERE published_date IS NULL OR CAST(published_date AS DATE) < DATE '2026-05-22')
ORDER BY url_key, modified_date DESC NULLS LAST, post_id
