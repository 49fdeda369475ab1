WITH p AS (
  SELECT COALESCE(date_subscribed, date_joined) AS j,
         CASE WHEN state = 'Unsubscribed' THEN date_unsubscribed END AS c
  FROM subscribers
  WHERE CAST(COALESCE(date_subscribed, date_joined) AS DATE) < DATE '2026-05-22'
    AND (date_unsubscribed IS NULL OR CAST(date_unsubscribed AS DATE) < DATE '2026-05-22')
), m AS (
  SELECT range AS month, CASE WHEN range = 12 THEN 365 ELSE 30 * range END AS days FROM range(13)
), t AS (SELECT greatest(count(*), 1) AS total FROM p)
SELECT CAST(m.month AS INTEGER) AS month, CAST(m.days AS INTEGER) AS days, t.total,
       CASE WHEN m.month = 0 THEN t.total
            ELSE (SELECT count(*) FROM p WHERE c IS NULL
                  OR epoch_us(c) - epoch_us(j) > m.days * 86400000000) END AS alive,
       CASE WHEN m.month = 0 THEN 100.0
            ELSE ((2000 * (SELECT count(*) FROM p WHERE c IS NULL
                  OR epoch_us(c) - epoch_us(j) > m.days * 86400000000) + t.total) // (2 * t.total)) / 10.0 END AS rate
FROM m, t ORDER BY month
