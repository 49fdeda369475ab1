WITH weeks AS (
  SELECT DATE '2026-05-18' - CAST(7 * i AS INTEGER) AS week_start FROM range(12) t(i)
), e AS (
  SELECT CAST(date_trunc('week', clicked_at) AS DATE) AS week_start,
         COALESCE(issue_name NOT IN (SELECT name FROM campaigns WHERE dayofweek(sent_at) = 0), false) AS not_sunday
  FROM click_events
  WHERE clicked_at >= TIMESTAMP '2026-03-02 00:00:00' AND clicked_at <= TIMESTAMP '2026-05-22 00:00:00'
)
SELECT w.week_start, strftime(w.week_start, '%b %d') AS label,
       count(e.week_start) AS clicks, count(e.week_start) FILTER (WHERE e.not_sunday) AS clicks_no_ss,
       w.week_start = DATE '2026-05-18' AS is_current
FROM weeks w LEFT JOIN e ON e.week_start = w.week_start
GROUP BY w.week_start ORDER BY w.week_start
