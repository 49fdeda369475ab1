WITH m AS (SELECT CAST(DATE '2026-05-01' - to_months(CAST(i AS INTEGER)) AS DATE) AS month_start FROM range(6) t(i)),
s AS (
  SELECT CAST(date_trunc('month', CAST(sent_at AS DATE)) AS DATE) AS month_start, clicks, unique_opens FROM campaigns
  WHERE sent_at IS NOT NULL AND CAST(sent_at AS DATE) < DATE '2026-05-22' AND recipients > 95
)
SELECT m.month_start, strftime(m.month_start, '%b %Y') AS label, COALESCE(sum(COALESCE(s.clicks, 0)), 0) AS clicks,
       COALESCE(sum(COALESCE(s.unique_opens, 0)), 0) AS unique_opens, count(s.month_start) AS campaigns,
       m.month_start = DATE '2026-05-01' AS is_current
FROM m LEFT JOIN s ON s.month_start = m.month_start GROUP BY m.month_start ORDER BY m.month_start
