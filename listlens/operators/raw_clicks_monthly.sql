WITH m AS (SELECT CAST(DATE '2026-05-01' - to_months(CAST(i AS INTEGER)) AS DATE) AS month_start FROM range(6) t(i)),
e AS (
  SELECT CAST(date_trunc('month', clicked_at) AS DATE) AS month_start,
         COALESCE(issue_name NOT IN (SELECT name FROM campaigns WHERE dayofweek(sent_at) = 0), false) AS not_sunday
  FROM click_events
  WHERE clicked_at >= TIMESTAMP '2025-12-01 00:00:00' AND clicked_at <= TIMESTAMP '2026-05-22 00:00:00'
)
SELECT m.month_start, strftime(m.month_start, '%b %Y') AS label, count(e.month_start) AS clicks,
       count(e.month_start) FILTER (WHERE e.not_sunday) AS clicks_no_ss, m.month_start = DATE '2026-05-01' AS is_current
FROM m LEFT JOIN e ON e.month_start = m.month_start GROUP BY m.month_start ORDER BY m.month_start
