SELECT email, lower(trim(email)) AS email_key, state, engagement_segment,
       COALESCE(date_subscribed, date_joined) AS joined_at,
       COALESCE(CAST(COALESCE(date_subscribed, date_joined) AS DATE) < DATE '2026-05-22', false) AS in_base,
       COALESCE(state = 'Active' AND engagement_segment NOT IN ('Ghosts', 'Zombies', 'Dormant'), false) AS is_send_to,
       CASE WHEN state = 'Unsubscribed' THEN date_unsubscribed END AS churned_at
FROM subscribers
