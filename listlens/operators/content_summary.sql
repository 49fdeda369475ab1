SELECT count(*) AS placements,
       count(DISTINCT COALESCE(NULLIF(url, ''), article_title)) AS unique_articles,
       COALESCE(sum(unique_clicks), 0) AS unique_clicks,
       COALESCE(sum(non_unique_clicks), 0) AS total_clicks,
       COALESCE(sum(unique_clicks), 0) AS total_article_clicks
FROM placements
