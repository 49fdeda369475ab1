WITH s AS (
  SELECT * FROM campaigns
  WHERE sent_at IS NOT NULL AND CAST(sent_at AS DATE) < DATE '2026-05-22' AND recipients > 95
    AND lower(COALESCE(name, '')) NOT LIKE '%sunday spotlight%'
), a AS (
  SELECT count(*) AS campaigns, COALESCE(sum(recipients), 0) AS recipients, COALESCE(sum(clicks), 0) AS clicks FROM s
)
SELECT campaigns, recipients, clicks,
       CASE WHEN campaigns = 0 THEN 0 ELSE (2 * clicks + campaigns) // (2 * campaigns) END AS clicks_per_campaign
FROM a
