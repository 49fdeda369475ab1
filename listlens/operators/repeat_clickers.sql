WITH c AS (
  SELECT lower(trim(email)) AS k, CAST(clicked_at AS DATE) AS d
  FROM click_events
  WHERE clicked_at IS NOT NULL AND email IS NOT NULL AND trim(email) <> ''
), w AS (SELECT * FROM (VALUES (7), (30)) t(window_days))
SELECT CAST(w.window_days AS INTEGER) AS window_days,
       (SELECT count(*) FROM (SELECT k FROM c WHERE d >= DATE '2026-05-22' - w.window_days
                              GROUP BY k HAVING count(*) >= 2)) AS repeaters
FROM w
ORDER BY window_days
