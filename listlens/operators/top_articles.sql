WITH t AS (
  SELECT * FROM placements
  ORDER BY unique_clicks DESC NULLS LAST, article_title NULLS LAST, issue_date NULLS LAST, url NULLS LAST
  LIMIT 40
), r AS (
  SELECT row_number() OVER (ORDER BY unique_clicks DESC NULLS LAST, article_title NULLS LAST,
                                     issue_date NULLS LAST, url NULLS LAST) AS rank, * FROM t
), m AS (SELECT CASE WHEN max(COALESCE(unique_clicks, 0)) = 0 THEN 1 ELSE max(COALESCE(unique_clicks, 0)) END AS top FROM r)
SELECT CAST(rank AS INTEGER) AS rank, COALESCE(NULLIF(article_title, ''), 'Unknown') AS title, issue_name AS issue,
       issue_date, COALESCE(url, '') AS url,
       CASE WHEN type IS NULL THEN 'Unknown' ELSE upper(type[1]) || lower(type[2:]) END AS type,
       COALESCE(story_position, 0) AS story_position, COALESCE(position_category, '') AS position_category,
       COALESCE(unique_clicks, 0) AS unique_clicks, COALESCE(non_unique_clicks, 0) AS total_clicks,
       CAST((200 * COALESCE(unique_clicks, 0) + m.top) // (2 * m.top) AS INTEGER) AS bar_width
FROM r, m ORDER BY rank
