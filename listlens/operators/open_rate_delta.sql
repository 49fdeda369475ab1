WITH w AS (
  SELECT CAST(date_trunc('week', CAST(sent_at AS DATE)) AS DATE) AS week, avg(CAST(open_rate AS DOUBLE)) AS a
  FROM campaigns
  WHERE sent_at IS NOT NULL AND CAST(sent_at AS DATE) <= DATE '2026-05-20' AND recipients > 95 AND open_rate IS NOT NULL
  GROUP BY 1
), r AS (SELECT *, row_number() OVER (ORDER BY week DESC) AS rn FROM w)
SELECT max(week) FILTER (WHERE rn = 1) AS latest_week, max(week) FILTER (WHERE rn = 2) AS earlier_week,
       max(a) FILTER (WHERE rn = 1) AS latest_avg, max(a) FILTER (WHERE rn = 2) AS earlier_avg,
       max(a) FILTER (WHERE rn = 1) - max(a) FILTER (WHERE rn = 2) AS delta
FROM r WHERE rn <= 2 HAVING count(*) > 0
