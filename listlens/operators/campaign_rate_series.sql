SELECT CAST(sent_at AS DATE) AS sent_date, name, CAST(open_rate AS DOUBLE) AS open_rate, CAST(click_rate AS DOUBLE) AS click_rate
FROM campaigns
WHERE sent_at IS NOT NULL AND CAST(sent_at AS DATE) < DATE '2026-05-22' AND recipients > 95
  AND lower(COALESCE(name, '')) NOT LIKE '%sunday spotlight%'
ORDER BY sent_at, name
