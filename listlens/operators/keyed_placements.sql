SELECT *, regexp_replace(lower(trim(split_part(url, '?', 1), '/')), '^https?://(www[.])?', '') AS url_key
FROM placements
WHERE lower(COALESCE(type, '')) NOT IN ('games', 'waitlist')
