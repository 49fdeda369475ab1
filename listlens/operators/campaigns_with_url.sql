SELECT name, sent_at, url FROM campaigns
WHERE recipients > 95 AND url IS NOT NULL AND url <> ''
ORDER BY sent_at DESC NULLS FIRST, name NULLS FIRST LIMIT 10
