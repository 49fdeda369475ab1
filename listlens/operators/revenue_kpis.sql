WITH c AS (
  SELECT CAST(trim(line_amount) AS DECIMAL(18, 4)) AS amount FROM sponsor_lines
  WHERE line_amount IS NOT NULL AND line_amount <> '' AND sponsor_type IS NOT NULL AND trim(sponsor_type) <> ''
), a AS (SELECT count(*) AS deals, sum(amount) AS total, max(amount) AS mx FROM c)
SELECT deals, COALESCE(total, 0) AS total_amount,
       CASE WHEN deals = 0 THEN 0
            ELSE ((2 * CAST(total * 10000 AS HUGEINT) + deals) // (2 * deals)) / 10000.0 END AS avg_amount,
       COALESCE(mx, 0) AS max_amount
FROM a
