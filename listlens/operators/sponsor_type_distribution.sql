SELECT trim(sponsor_type) AS label, count(*) AS cnt
FROM sponsor_lines WHERE sponsor_type IS NOT NULL AND trim(sponsor_type) <> ''
GROUP BY 1 ORDER BY cnt DESC, label
