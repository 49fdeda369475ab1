SELECT COALESCE(NULLIF(exercise_freq, ''), NULLIF(exercise_freq_male, ''), NULLIF(exercise_freq_female, ''), 'Unknown') AS label,
       count(*) AS cnt
FROM quiz_responses GROUP BY 1 ORDER BY cnt DESC, label LIMIT 8
