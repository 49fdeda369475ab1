SELECT email, lower(trim(email)) AS email_key, issue_name, clicked_at, CAST(clicked_at AS DATE) AS click_date
FROM click_events
WHERE clicked_at IS NOT NULL AND email IS NOT NULL AND trim(email) <> ''
