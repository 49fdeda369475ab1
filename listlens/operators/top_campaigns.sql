WITH s AS (
  SELECT * FROM campaigns
  WHERE sent_at IS NOT NULL AND CAST(sent_at AS DATE) < DATE '2026-05-22' AND recipients > 95
    AND lower(COALESCE(name, '')) NOT LIKE '%sunday spotlight%' AND open_rate IS NOT NULL
)
SELECT CAST(row_number() OVER (ORDER BY open_rate DESC, sent_at DESC, name NULLS FIRST) AS INTEGER) AS rank,
       name, CAST(sent_at AS DATE) AS sent_date, recipients,
       CAST(open_rate AS DOUBLE) AS open_rate, CAST(click_rate AS DOUBLE) AS click_rate
FROM s ORDER BY rank LIMIT 15
