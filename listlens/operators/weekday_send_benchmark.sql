WITH s AS (
  SELECT *, CAST(sent_at AS DATE) AS sd, CAST(isodow(sent_at) AS INTEGER) AS dow FROM campaigns
  WHERE sent_at IS NOT NULL AND recipients > 95 AND CAST(sent_at AS DATE) <= DATE '2026-05-22'
    AND lower(COALESCE(name, '')) NOT LIKE '%sunday spotlight%'
), r AS (SELECT *, row_number() OVER (PARTITION BY dow ORDER BY sent_at DESC, name NULLS FIRST) AS rn FROM s),
k AS (SELECT *, sd > DATE '2026-05-20' AS in_progress, COALESCE(clicks, 0) AS c FROM r WHERE rn <= 5),
m AS (SELECT dow, sum(c) FILTER (WHERE NOT in_progress) AS ss, count(*) FILTER (WHERE NOT in_progress) AS kk FROM k GROUP BY dow)
SELECT k.dow AS isodow, name, sent_at, c AS clicks, in_progress,
       CASE WHEN kk > 0 THEN CAST(ss AS DOUBLE) / kk END AS weekday_mean,
       CASE WHEN kk > 0 AND ss <> 0 THEN
         (CASE WHEN c * kk >= ss THEN (2000 * (c * kk - ss) + ss) // (2 * ss)
               ELSE -((2000 * (ss - c * kk) + ss) // (2 * ss)) END) / 10.0 END AS pct_diff,
       CASE WHEN kk > 0 THEN c * kk >= ss END AS at_or_above
FROM k JOIN m ON m.dow = k.dow
