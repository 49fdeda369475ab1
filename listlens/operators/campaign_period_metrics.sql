WITH s AS (
  SELECT * FROM campaigns
  WHERE sent_at IS NOT NULL AND CAST(sent_at AS DATE) < DATE '2026-05-22' AND recipients > 95
    AND lower(COALESCE(name, '')) NOT LIKE '%sunday spotlight%'
), t AS (
  SELECT 'week' AS grain, CAST(date_trunc('week', CAST(sent_at AS DATE)) AS DATE) AS period, * FROM s
  UNION ALL
  SELECT 'month', CAST(date_trunc('month', CAST(sent_at AS DATE)) AS DATE), * FROM s
), a AS (
  SELECT grain, period, count(*) AS campaigns, COALESCE(sum(recipients), 0) AS recipients,
         COALESCE(sum(unique_opens), 0) AS unique_opens, COALESCE(sum(clicks), 0) AS clicks
  FROM t GROUP BY grain, period
)
SELECT grain, period, campaigns, recipients, unique_opens, clicks,
       (2 * clicks + campaigns) // (2 * campaigns) AS clicks_per_campaign,
       CASE WHEN unique_opens = 0 THEN NULL ELSE ((2000 * clicks + unique_opens) // (2 * unique_opens)) / 10.0 END AS click_to_open_pct
FROM a
