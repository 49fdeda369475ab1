WITH w AS (SELECT DATE '2026-05-18' - CAST(7 * i AS INTEGER) AS week_start FROM range(8) t(i)),
s AS (
  SELECT CAST(date_trunc('week', CAST(sent_at AS DATE)) AS DATE) AS week_start, clicks, unique_opens FROM campaigns
  WHERE sent_at IS NOT NULL AND CAST(sent_at AS DATE) < DATE '2026-05-22' AND recipients > 95
)
SELECT w.week_start, strftime(w.week_start, '%b %d') AS label, COALESCE(sum(COALESCE(s.clicks, 0)), 0) AS clicks,
       COALESCE(sum(COALESCE(s.unique_opens, 0)), 0) AS unique_opens, count(s.week_start) AS campaigns,
       w.week_start = DATE '2026-05-18' AS is_current
FROM w LEFT JOIN s ON s.week_start = w.week_start GROUP BY w.week_start ORDER BY w.week_start
