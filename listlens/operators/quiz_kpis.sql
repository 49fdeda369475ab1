WITH q AS (
  SELECT count(*) AS completed, sum(age) AS s, count(age) AS n FROM quiz_responses WHERE longevity_score IS NOT NULL
), b AS (
  SELECT count(*) FILTER (WHERE has_taken_longevity_quiz) AS quiz_takers,
         count(*) FILTER (WHERE took_fitness_quiz = '1') AS fitness_quiz_takers,
         count(*) FILTER (WHERE took_menu_quiz = '1') AS menu_quiz_takers
  FROM subscribers WHERE CAST(COALESCE(date_subscribed, date_joined) AS DATE) < DATE '2026-05-22'
)
SELECT completed, CASE WHEN n = 0 THEN 0.0 ELSE ((20 * s + n) // (2 * n)) / 10.0 END AS avg_age,
       quiz_takers, fitness_quiz_takers, menu_quiz_takers
FROM q, b
