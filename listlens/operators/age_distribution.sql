SELECT CASE WHEN age < 35 THEN 'Under 35' WHEN age < 45 THEN '35–44' WHEN age < 55 THEN '45–54'
            WHEN age < 65 THEN '55–64' WHEN age < 75 THEN '65–74' ELSE '75+' END AS label,
       count(*) AS cnt
FROM quiz_responses WHERE age IS NOT NULL
GROUP BY 1 ORDER BY min(age)
