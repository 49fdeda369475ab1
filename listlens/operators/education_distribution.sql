SELECT COALESCE(NULLIF(education_level, ''), 'Unknown') AS label, count(*) AS cnt
FROM quiz_responses GROUP BY 1 ORDER BY cnt DESC, label LIMIT 12
