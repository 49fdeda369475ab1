-- Each click belongs to the latest earlier send of its name (an as-of join).
WITH sends AS (
  SELECT name, sent_at,
         bool_or(coalesce(recipients > 95, false) AND sent_at::DATE <= DATE '2026-05-22' - 30) AS counts
  FROM campaigns WHERE name IS NOT NULL AND sent_at IS NOT NULL GROUP BY ALL
), own AS (
  SELECT date_diff('day', s.sent_at::DATE, c.clicked_at::DATE)::INT AS day
  FROM (FROM click_events WHERE clicked_at IS NOT NULL) c
  ASOF JOIN sends s ON c.issue_name = s.name AND c.clicked_at >= s.sent_at
  WHERE s.counts
), days AS (SELECT day, count(*) AS clicks FROM own GROUP BY day)
SELECT day, clicks, (sum(clicks) OVER (ORDER BY day))::BIGINT AS arrived,
       round((sum(clicks) OVER (ORDER BY day) * 100)::DECIMAL(30, 6) / sum(clicks) OVER (), 1)::DOUBLE AS arrived_pct
FROM days
