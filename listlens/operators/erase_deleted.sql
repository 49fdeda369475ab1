WITH rows AS (
  SELECT 'subscribers' AS table_name, email FROM subscribers UNION ALL SELECT 'acquisitions', email FROM acquisitions
  UNION ALL SELECT 'click_events', email FROM click_events UNION ALL SELECT 'click_totals', email_address FROM click_totals
  UNION ALL SELECT 'quiz_responses', email FROM quiz_responses
), gone AS (
  SELECT lower(trim(email, E' \t\n\r\x0b\x0c')) AS email_key FROM subscribers
  GROUP BY 1 HAVING email_key <> '' AND bool_and(state IS NOT DISTINCT FROM 'Deleted')
)
SELECT table_name, count(*) AS row_count, count(email_key) AS erased
FROM rows LEFT JOIN gone ON email_key = lower(trim(email, E' \t\n\r\x0b\x0c')) GROUP BY table_name
