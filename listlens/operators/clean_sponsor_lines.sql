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
SELECT * FROM clean
