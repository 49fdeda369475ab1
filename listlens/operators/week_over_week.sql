WITH l AS (
  SELECT *, CAST(sent_at AS DATE) AS sent_date, CAST(isodow(sent_at) AS INTEGER) AS isodow FROM campaigns
  WHERE sent_at IS NOT NULL AND CAST(sent_at AS DATE) <= DATE '2026-05-20' AND recipients > 95
), a AS (SELECT CAST(date_trunc('week', max(sent_date)) AS DATE) AS wk FROM l),
s AS (
  SELECT l.*, CASE WHEN CAST(date_trunc('week', sent_date) AS DATE) = a.wk THEN 'cur' ELSE 'prev' END AS side
  FROM l, a WHERE CAST(date_trunc('week', sent_date) AS DATE) IN (a.wk, a.wk - 7)
), g AS (
  SELECT side, count(*) AS campaigns, sum(COALESCE(recipients, 0)) AS recipients,
         sum(COALESCE(unique_opens, 0)) AS unique_opens, sum(COALESCE(clicks, 0)) AS clicks,
         sum(COALESCE(unsubs, 0)) AS unsubs, sum(COALESCE(bounced, 0)) AS bounced,
         CAST((200 * sum(CAST(COALESCE(open_rate, 0) * 1000000 AS BIGINT)) + count(*) * 1000000)
              // (2 * count(*) * 1000000) AS DECIMAL(12, 2)) / 100 AS avg_open_rate,
         CAST((200 * sum(CAST(COALESCE(click_rate, 0) * 1000000 AS BIGINT)) + count(*) * 1000000)
              // (2 * count(*) * 1000000) AS DECIMAL(12, 2)) / 100 AS avg_click_rate,
         round(max(COALESCE(open_rate, 0)), 2) AS best_open_rate, round(max(COALESCE(click_rate, 0)), 2) AS best_click_rate
  FROM s GROUP BY side
), c AS (SELECT * FROM g WHERE side = 'cur'), p AS (SELECT * FROM g WHERE side = 'prev'),
w AS (SELECT c.campaigns AS c_n, p.campaigns AS p_n, c.campaigns AS c_campaigns, p.campaigns AS p_campaigns, c.recipients AS c_recipients, p.recipients AS p_recipients, c.unique_opens AS c_unique_opens, p.unique_opens AS p_unique_opens, c.clicks AS c_clicks, p.clicks AS p_clicks, c.unsubs AS c_unsubs, p.unsubs AS p_unsubs, c.bounced AS c_bounced, p.bounced AS p_bounced, c.avg_open_rate AS c_avg_open_rate, p.avg_open_rate AS p_avg_open_rate, c.avg_click_rate AS c_avg_click_rate, p.avg_click_rate AS p_avg_click_rate, c.best_open_rate AS c_best_open_rate, p.best_open_rate AS p_best_open_rate, c.best_click_rate AS c_best_click_rate, p.best_click_rate AS p_best_click_rate
      FROM a LEFT JOIN c ON true LEFT JOIN p ON true WHERE a.wk IS NOT NULL)
SELECT 'campaigns' AS metric, CAST(c_campaigns AS DOUBLE) AS current, CAST(p_campaigns AS DOUBLE) AS previous,
       CASE WHEN (c_n IS NOT NULL AND p_n IS NOT NULL) THEN CAST(c_campaigns - p_campaigns AS DOUBLE) END AS delta,
       CASE WHEN (c_n IS NOT NULL AND p_n IS NOT NULL) AND p_campaigns <> 0 THEN
         (CASE WHEN c_campaigns >= p_campaigns THEN (2000 * (c_campaigns - p_campaigns) + p_campaigns) // (2 * p_campaigns)
               ELSE -((2000 * (p_campaigns - c_campaigns) + p_campaigns) // (2 * p_campaigns)) END) / 10.0 END AS pct_change FROM w
UNION ALL
SELECT 'recipients' AS metric, CAST(c_recipients AS DOUBLE) AS current, CAST(p_recipients AS DOUBLE) AS previous,
       CASE WHEN (c_n IS NOT NULL AND p_n IS NOT NULL) THEN CAST(c_recipients - p_recipients AS DOUBLE) END AS delta,
       CASE WHEN (c_n IS NOT NULL AND p_n IS NOT NULL) AND p_recipients <> 0 THEN
         (CASE WHEN c_recipients >= p_recipients THEN (2000 * (c_recipients - p_recipients) + p_recipients) // (2 * p_recipients)
               ELSE -((2000 * (p_recipients - c_recipients) + p_recipients) // (2 * p_recipients)) END) / 10.0 END AS pct_change FROM w
UNION ALL
SELECT 'unique_opens' AS metric, CAST(c_unique_opens AS DOUBLE) AS current, CAST(p_unique_opens AS DOUBLE) AS previous,
       CASE WHEN (c_n IS NOT NULL AND p_n IS NOT NULL) THEN CAST(c_unique_opens - p_unique_opens AS DOUBLE) END AS delta,
       CASE WHEN (c_n IS NOT NULL AND p_n IS NOT NULL) AND p_unique_opens <> 0 THEN
         (CASE WHEN c_unique_opens >= p_unique_opens THEN (2000 * (c_unique_opens - p_unique_opens) + p_unique_opens) // (2 * p_unique_opens)
               ELSE -((2000 * (p_unique_opens - c_unique_opens) + p_unique_opens) // (2 * p_unique_opens)) END) / 10.0 END AS pct_change FROM w
UNION ALL
SELECT 'clicks' AS metric, CAST(c_clicks AS DOUBLE) AS current, CAST(p_clicks AS DOUBLE) AS previous,
       CASE WHEN (c_n IS NOT NULL AND p_n IS NOT NULL) THEN CAST(c_clicks - p_clicks AS DOUBLE) END AS delta,
       CASE WHEN (c_n IS NOT NULL AND p_n IS NOT NULL) AND p_clicks <> 0 THEN
         (CASE WHEN c_clicks >= p_clicks THEN (2000 * (c_clicks - p_clicks) + p_clicks) // (2 * p_clicks)
               ELSE -((2000 * (p_clicks - c_clicks) + p_clicks) // (2 * p_clicks)) END) / 10.0 END AS pct_change FROM w
UNION ALL
SELECT 'unsubs' AS metric, CAST(c_unsubs AS DOUBLE) AS current, CAST(p_unsubs AS DOUBLE) AS previous,
       CASE WHEN (c_n IS NOT NULL AND p_n IS NOT NULL) THEN CAST(c_unsubs - p_unsubs AS DOUBLE) END AS delta,
       CASE WHEN (c_n IS NOT NULL AND p_n IS NOT NULL) AND p_unsubs <> 0 THEN
         (CASE WHEN c_unsubs >= p_unsubs THEN (2000 * (c_unsubs - p_unsubs) + p_unsubs) // (2 * p_unsubs)
               ELSE -((2000 * (p_unsubs - c_unsubs) + p_unsubs) // (2 * p_unsubs)) END) / 10.0 END AS pct_change FROM w
UNION ALL
SELECT 'bounced', CAST(c_bounced AS DOUBLE), CAST(p_bounced AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE) FROM w
UNION ALL
SELECT 'avg_open_rate', CAST(c_avg_open_rate AS DOUBLE), CAST(p_avg_open_rate AS DOUBLE), CASE WHEN (c_n IS NOT NULL AND p_n IS NOT NULL) THEN CAST(c_avg_open_rate - p_avg_open_rate AS DOUBLE) END, CAST(NULL AS DOUBLE) FROM w
UNION ALL
SELECT 'avg_click_rate', CAST(c_avg_click_rate AS DOUBLE), CAST(p_avg_click_rate AS DOUBLE), CASE WHEN (c_n IS NOT NULL AND p_n IS NOT NULL) THEN CAST(c_avg_click_rate - p_avg_click_rate AS DOUBLE) END, CAST(NULL AS DOUBLE) FROM w
UNION ALL
SELECT 'best_open_rate', CAST(c_best_open_rate AS DOUBLE), CAST(p_best_open_rate AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE) FROM w
UNION ALL
SELECT 'best_click_rate', CAST(c_best_click_rate AS DOUBLE), CAST(p_best_click_rate AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE) FROM w
