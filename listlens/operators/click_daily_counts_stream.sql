SELECT CAST(clicked_at AS DATE) AS click_date, count(*) AS clicks,
       count(*) FILTER (WHERE COALESCE(issue_name NOT IN (SELECT name FROM campaigns WHERE dayofweek(sent_at) = 0), false)) AS clicks_no_ss
FROM click_events WHERE clicked_at IS NOT NULL
GROUP BY 1 ORDER BY 1
