WITH s AS (
  SELECT * FROM campaigns
  WHERE sent_at IS NOT NULL AND CAST(sent_at AS DATE) < DATE '2026-05-22' AND recipients > 95
), a AS (
  SELECT count(*) AS total_campaigns,
         COALESCE(sum(recipients), 0) AS total_recipients,
         COALESCE(sum(unique_opens), 0) AS total_unique_opens,
         COALESCE(sum(clicks), 0) AS total_clicks,
         COALESCE(sum(unsubs), 0) AS total_unsubs,
         COALESCE(sum(bounced), 0) AS total_bounced,
         COALESCE(sum(complaints), 0) AS total_complaints,
         sum(CAST(open_rate * 1000000 AS BIGINT)) AS so, count(open_rate) AS no_,
         sum(CAST(click_rate * 1000000 AS BIGINT)) AS sc, count(click_rate) AS nc,
         max(open_rate) AS bo, max(click_rate) AS bc
  FROM s
)
SELECT total_campaigns, total_recipients, total_unique_opens, total_clicks, total_unsubs,
       total_bounced, total_complaints,
       CASE WHEN no_ = 0 THEN 0.0 ELSE ((200 * so + no_ * 1000000) // (2 * no_ * 1000000)) / 100.0 END AS avg_open_rate,
       CASE WHEN nc = 0 THEN 0.0 ELSE ((200 * sc + nc * 1000000) // (2 * nc * 1000000)) / 100.0 END AS avg_click_rate,
       CAST(COALESCE(bo, 0) AS DOUBLE) AS best_open_rate,
       CAST(COALESCE(bc, 0) AS DOUBLE) AS best_click_rate
FROM a
