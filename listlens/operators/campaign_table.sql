SELECT COALESCE(name, '') AS name, COALESCE(subject, '') AS subject, CAST(sent_at AS DATE) AS sent_date, sent_at,
       COALESCE(recipients, 0) AS recipients, COALESCE(unique_opens, 0) AS unique_opens,
       CAST(COALESCE(open_rate, 0) AS DOUBLE) AS open_rate, COALESCE(clicks, 0) AS clicks,
       CAST(COALESCE(click_rate, 0) AS DOUBLE) AS click_rate, COALESCE(unsubs, 0) AS unsubs,
       COALESCE(bounced, 0) AS bounced, COALESCE(url, '') AS url
FROM campaigns
WHERE sent_at IS NOT NULL AND CAST(sent_at AS DATE) < DATE '2026-05-22' AND recipients > 95
ORDER BY sent_date DESC, sent_at, name
