SELECT 'placement' AS source, url, CAST(NULL AS VARCHAR) AS categories, issue_name
FROM placements WHERE lower(url) LIKE '%sleep%'
UNION ALL
SELECT 'article', article_url, categories, CAST(NULL AS VARCHAR) FROM articles WHERE lower(article_url) LIKE '%sleep%'
