WITH clean AS (
  SELECT record_id, CAST(trim(line_amount) AS DECIMAL(18, 4)) AS amount, sponsor_type,
         CASE WHEN sponsor_name IS NULL THEN 'Unknown'
              WHEN json_valid(sponsor_name) AND json_type(sponsor_name) = 'ARRAY'
                   AND json_type(sponsor_name, '$[0]') = 'VARCHAR' THEN json_extract_string(sponsor_name, '$[0]')
              ELSE sponsor_name END AS sponsor,
         issue_date
  FROM sponsor_lines
  WHERE line_amount IS NOT NULL AND line_amount <> '' AND sponsor_type IS NOT NULL AND trim(sponsor_type) <> ''
)
, g AS (SELECT sponsor, count(*) AS deals, sum(amount) AS line_amount FROM clean GROUP BY 1),
t AS (SELECT * FROM g ORDER BY line_amount DESC, sponsor LIMIT 10),
tot AS (SELECT COALESCE(sum(amount), 0) AS total FROM clean)
SELECT sponsor, deals, line_amount,
       ((CAST(line_amount * 10000 AS HUGEINT) * 200 + deals * 10000) // (2 * deals * 10000)) / 100.0 AS avg_per_deal,
       CASE WHEN tot.total = 0 THEN 0.0
            ELSE ((CAST(line_amount * 10000 AS HUGEINT) * 2000 + CAST(tot.total * 10000 AS HUGEINT))
                  // (2 * CAST(tot.total * 10000 AS HUGEINT))) / 10.0 END AS share_pct
FROM t, tot
