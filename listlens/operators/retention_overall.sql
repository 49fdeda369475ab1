WITH b AS (
  SELECT *, COALESCE(date_subscribed, date_joined) AS j FROM subscribers
  WHERE CAST(COALESCE(date_subscribed, date_joined) AS DATE) < DATE '2026-05-22'
), l AS (
  SELECT CAST(epoch_us(date_unsubscribed) - epoch_us(j) AS HUGEINT) AS us FROM b
  WHERE state = 'Unsubscribed' AND date_unsubscribed IS NOT NULL
    AND CAST(date_unsubscribed AS DATE) < DATE '2026-05-22'
), c AS (
  SELECT count(*) AS total,
         count(*) FILTER (WHERE state = 'Active' AND engagement_segment NOT IN ('Ghosts', 'Zombies', 'Dormant')) AS active,
         count(*) FILTER (WHERE state = 'Unsubscribed') AS churned,
         (SELECT sum(us) FROM l) AS s, (SELECT count(*) FROM l) AS n,
         (SELECT quantile_cont(CAST(us AS DOUBLE), 0.5) FROM l) AS med
  FROM b
)
SELECT total, active, churned,
  CASE WHEN total = 0 THEN 0.0 ELSE ((2000 * active + total) // (2 * total)) / 10.0 END AS active_rate,
  CASE WHEN total = 0 THEN 0.0 ELSE ((2000 * churned + total) // (2 * total)) / 10.0 END AS churn_rate,
  CAST(CASE WHEN n = 0 THEN 0
            WHEN s >= 0 THEN (2 * s + n * 86400000000) // (2 * n * 86400000000)
            ELSE -((2 * (-s) + n * 86400000000) // (2 * n * 86400000000)) END AS BIGINT) AS avg_lifespan_days,
  CAST(COALESCE(round(med / 86400000000.0), 0) AS BIGINT) AS median_lifespan_days
FROM c
