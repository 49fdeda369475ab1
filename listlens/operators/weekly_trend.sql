WITH l AS (
  SELECT * FROM campaigns WHERE sent_at IS NOT NULL AND CAST(sent_at AS DATE) <= DATE '2026-05-20' AND recipients > 95
), a AS (SELECT CAST(date_trunc('week', max(CAST(sent_at AS DATE))) AS DATE) AS wk FROM l),
w AS (SELECT a.wk - CAST(7 * i AS INTEGER) AS week_start FROM a, range(12) t(i) WHERE a.wk IS NOT NULL),
s AS (
  SELECT CAST(date_trunc('week', CAST(sent_at AS DATE)) AS DATE) AS week_start, count(*) AS n,
         sum(CAST(COALESCE(open_rate, 0) * 1000000 AS BIGINT)) AS so, sum(CAST(COALESCE(click_rate, 0) * 1000000 AS BIGINT)) AS sc,
         sum(COALESCE(recipients, 0)) AS recipients, sum(COALESCE(clicks, 0)) AS clicks
  FROM l GROUP BY 1
)
SELECT w.week_start, strftime(w.week_start, '%b %d') AS label, COALESCE(s.n, 0) AS campaigns,
       CASE WHEN s.n IS NULL THEN NULL ELSE ((200 * s.so + s.n * 1000000) // (2 * s.n * 1000000)) / 100.0 END AS avg_open_rate,
       CASE WHEN s.n IS NULL THEN NULL ELSE ((200 * s.sc + s.n * 1000000) // (2 * s.n * 1000000)) / 100.0 END AS avg_click_rate,
       COALESCE(s.recipients, 0) AS recipients, COALESCE(s.clicks, 0) AS clicks
FROM w LEFT JOIN s ON s.week_start = w.week_start ORDER BY w.week_start
