WITH r AS (
  SELECT DISTINCT lower(trim(email, E' \t\n\r\x0b\x0c')) AS reader,
         regexp_replace(lower(trim(split_part(link_url, '?', 1), '/')), '^https?://(www\.)?', '') AS link
  FROM click_events WHERE trim(email, E' \t\n\r\x0b\x0c') <> ''
), t AS (SELECT link, count(*) AS readers FROM r WHERE link <> '' GROUP BY link),
pairs AS (
  SELECT a.link, b.link AS related_link, count(*) AS shared_readers
  FROM r a JOIN r b ON a.reader = b.reader AND a.link <> b.link WHERE a.link <> '' AND b.link <> '' GROUP BY ALL
), scored AS (
  SELECT p.*, shared_readers / (x.readers + y.readers - shared_readers) AS similarity
  FROM pairs p JOIN t x ON x.link = p.link JOIN t y ON y.link = p.related_link
)
SELECT link, row_number() OVER (PARTITION BY link ORDER BY similarity DESC, shared_readers DESC, related_link)::INT AS rank,
       related_link, shared_readers, similarity
FROM scored QUALIFY rank <= 5
