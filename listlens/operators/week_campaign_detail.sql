WITH l AS (
  SELECT * FROM campaigns WHERE sent_at IS NOT NULL AND CAST(sent_at AS DATE) <= DATE '2026-05-20' AND recipients > 95
), a AS (SELECT CAST(date_trunc('week', max(CAST(sent_at AS DATE))) AS DATE) AS wk FROM l)
SELECT CASE WHEN CAST(date_trunc('week', CAST(sent_at AS DATE)) AS DATE) = a.wk THEN 'current' ELSE 'previous' END AS period,
       COALESCE(name, '') AS name, COALESCE(subject, '') AS subject, CAST(sent_at AS DATE) AS sent_date,
       strftime(sent_at, '%A') AS weekday, COALESCE(recipients, 0) AS recipients, COALESCE(unique_opens, 0) AS unique_opens,
       COALESCE(clicks, 0) AS clicks, COALESCE(unsubs, 0) AS unsubs,
       CAST(round(COALESCE(open_rate, 0), 2) AS DOUBLE) AS open_rate, CAST(round(COALESCE(click_rate, 0), 2) AS DOUBLE) AS click_rate,
       COALESCE(url, '') AS url
FROM l, a
WHERE CAST(date_trunc('week', CAST(sent_at AS DATE)) AS DATE) IN (a.wk, a.wk - 7)
ORDER BY sent_at, name
