WITH c AS (
  SELECT issue_name, lower(trim(email, E' \t\n\r\x0b\x0c')) AS email_key, clicked_at, link_url FROM click_events
  WHERE clicked_at IS NOT NULL AND trim(email, E' \t\n\r\x0b\x0c') <> ''
), starts AS (  -- moments from which 10 seconds hold three links
  SELECT a.email_key, a.clicked_at FROM (SELECT DISTINCT email_key, clicked_at FROM c) a
  JOIN c b ON b.email_key = a.email_key AND b.clicked_at BETWEEN a.clicked_at AND a.clicked_at + INTERVAL 10 SECOND
  GROUP BY ALL HAVING count(DISTINCT b.link_url) >= 3
), judged AS (
  SELECT *, EXISTS (SELECT 1 FROM starts s WHERE s.email_key = c.email_key
                    AND c.clicked_at BETWEEN s.clicked_at AND s.clicked_at + INTERVAL 10 SECOND) AS machine
  FROM c
)
SELECT issue_name, count(*) AS clicks, count(*) FILTER (machine) AS machine_clicks,
       count(DISTINCT email_key) AS clickers, count(DISTINCT email_key) FILTER (NOT machine) AS human_clickers
FROM judged GROUP BY issue_name
