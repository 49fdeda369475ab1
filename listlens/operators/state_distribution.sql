SELECT COALESCE(NULLIF(state, ''), 'Unknown') AS state, count(*) AS cnt
FROM subscribers
WHERE CAST(COALESCE(date_subscribed, date_joined) AS DATE) < DATE '2026-05-22'
GROUP BY 1
ORDER BY cnt DESC, state
