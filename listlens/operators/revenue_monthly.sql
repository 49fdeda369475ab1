WITH c AS (
  SELECT CAST(trim(line_amount) AS DECIMAL(18, 4)) AS amount,
         CAST(date_trunc('month', CAST(trim(issue_date) AS DATE)) AS DATE) AS month
  FROM sponsor_lines
  WHERE line_amount IS NOT NULL AND line_amount <> '' AND sponsor_type IS NOT NULL AND trim(sponsor_type) <> ''
    AND issue_date IS NOT NULL AND trim(issue_date) <> ''
)
SELECT month, strftime(month, '%b %Y') AS label, sum(amount) AS line_amount, count(*) AS deals,
       month >= DATE '2026-05-01' AS in_progress
FROM c GROUP BY month ORDER BY month
