WITH d AS (SELECT CAST(DATE '2026-05-22' - to_months(CAST(i AS INTEGER)) AS DATE) AS day FROM range(4) t(i)),
s AS (SELECT CAST(sent_at AS DATE) AS day, clicks, unique_opens FROM campaigns WHERE sent_at IS NOT NULL AND recipients > 95)
SELECT d.day, strftime(d.day, '%b %d, %Y') AS label, COALESCE(sum(COALESCE(s.clicks, 0)), 0) AS clicks,
       COALESCE(sum(COALESCE(s.unique_opens, 0)), 0) AS unique_opens, count(s.day) AS campaigns,
       d.day = DATE '2026-05-22' AS is_current
FROM d LEFT JOIN s ON s.day = d.day GROUP BY d.day ORDER BY d.day
