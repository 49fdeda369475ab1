SELECT 'subscribers' AS table_name, count(*) AS row_count FROM subscribers
UNION ALL
SELECT 'acquisitions' AS table_name, count(*) AS row_count FROM acquisitions
UNION ALL
SELECT 'growth_history' AS table_name, count(*) AS row_count FROM growth_history
UNION ALL
SELECT 'campaigns' AS table_name, count(*) AS row_count FROM campaigns
UNION ALL
SELECT 'click_events' AS table_name, count(*) AS row_count FROM click_events
UNION ALL
SELECT 'click_totals' AS table_name, count(*) AS row_count FROM click_totals
UNION ALL
SELECT 'placements' AS table_name, count(*) AS row_count FROM placements
UNION ALL
SELECT 'articles' AS table_name, count(*) AS row_count FROM articles
UNION ALL
SELECT 'quiz_responses' AS table_name, count(*) AS row_count FROM quiz_responses
UNION ALL
SELECT 'sponsor_lines' AS table_name, count(*) AS row_count FROM sponsor_lines
