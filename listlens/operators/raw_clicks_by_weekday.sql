WITH d AS (SELECT DATE '2026-05-22' - CAST(i AS INTEGER) AS day FROM range(35) t(i)),
e AS (
  SELECT CAST(clicked_at AS DATE) AS day,
         COALESCE(issue_name NOT IN (SELECT name FROM campaigns WHERE dayofweek(sent_at) = 0), false) AS not_sunday
  FROM click_events
  WHERE clicked_at >= TIMESTAMP '2026-04-18 00:00:00' AND clicked_at <= TIMESTAMP '2026-05-22 00:00:00'
)
SELECT d.day, strftime(d.day, '%a') AS dow, strftime(d.day, '%a %b %d') AS label, count(e.day) AS clicks,
       count(e.day) FILTER (WHERE e.not_sunday) AS clicks_no_ss, d.day = DATE '2026-05-22' AS is_current
FROM d LEFT JOIN e ON e.day = d.day GROUP BY d.day ORDER BY d.day
