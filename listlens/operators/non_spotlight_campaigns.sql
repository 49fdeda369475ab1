SELECT name, subject, sent_at, recipients, unique_opens, clicks, open_rate, click_rate, url
FROM campaigns WHERE lower(COALESCE(name, '')) NOT LIKE '%sunday spotlight%'
