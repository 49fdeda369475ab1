WITH s AS (
  SELECT * FROM campaigns
  WHERE sent_at IS NOT NULL AND CAST(sent_at AS DATE) < DATE '2026-05-22' AND recipients > 95
  ORDER BY sent_at DESC, name NULLS FIRST LIMIT 30
)
SELECT substr(COALESCE(name, ''), 1, 20) AS label, sent_at, COALESCE(recipients, 0) AS recipients,
       CAST(COALESCE(open_rate, 0) AS DOUBLE) AS open_rate, CAST(COALESCE(click_rate, 0) AS DOUBLE) AS click_rate
FROM s ORDER BY sent_at
