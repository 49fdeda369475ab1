SELECT email, issue_name, clicked_at,
       COALESCE(issue_name NOT IN (SELECT name FROM campaigns WHERE dayofweek(sent_at) = 0), false) AS not_sunday
FROM click_events
