SELECT CASE WHEN is_obese IS NULL THEN 'Unknown'
            WHEN lower(is_obese) IN ('1', 'true', 'yes', 'y') THEN 'Obese'
            WHEN lower(is_obese) IN ('0', 'false', 'no', 'n') THEN 'Not Obese'
            ELSE is_obese END AS label,
       count(*) AS cnt
FROM quiz_responses GROUP BY 1 ORDER BY cnt DESC, label
