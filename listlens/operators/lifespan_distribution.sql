WITH p AS (
  SELECT (epoch_us(COALESCE(CASE WHEN state = 'Unsubscribed' THEN date_unsubscribed END, TIMESTAMP '2026-05-22 00:00:00'))
          - epoch_us(COALESCE(date_subscribed, date_joined))) / 86400000000.0 AS d
  FROM subscribers
  WHERE CAST(COALESCE(date_subscribed, date_joined) AS DATE) < DATE '2026-05-22'
    AND (date_unsubscribed IS NULL OR CAST(date_unsubscribed AS DATE) < DATE '2026-05-22')
), b AS (SELECT * FROM (VALUES (1, '0-30', 0, 30), (2, '31-90', 31, 90), (3, '91-180', 91, 180),
                               (4, '181-365', 181, 365), (5, '365+', 365, NULL)) t(i, bucket, lo, hi))
SELECT bucket,
       (SELECT count(*) FROM p WHERE CASE WHEN b.hi IS NULL THEN d > b.lo ELSE d BETWEEN b.lo AND b.hi END) AS cnt
FROM b ORDER BY i
