WITH b AS (
  SELECT * FROM subscribers
  WHERE CAST(COALESCE(date_subscribed, date_joined) AS DATE) < DATE '2026-05-22'
), c AS (
  SELECT count(*) AS total_all_states,
         count(*) FILTER (WHERE state = 'Active') AS total_subscribers,
         count(*) FILTER (WHERE state = 'Unsubscribed') AS unsubscribed_count,
         count(*) FILTER (WHERE state = 'Bounced') AS bounced_count,
         count(*) FILTER (WHERE state = 'Deleted') AS deleted_count,
         count(*) FILTER (WHERE has_taken_longevity_quiz) AS quiz_takers,
         count(*) FILTER (WHERE took_fitness_quiz = '1') AS fitness_quiz_takers,
         count(*) FILTER (WHERE took_menu_quiz = '1') AS menu_quiz_takers
  FROM b
)
SELECT *,
  CASE WHEN total_all_states = 0 THEN 0.0
       ELSE ((2000 * total_subscribers + total_all_states) // (2 * total_all_states)) / 10.0 END AS active_rate,
  CASE WHEN total_subscribers = 0 THEN 0.0
       ELSE ((2000 * quiz_takers + total_subscribers) // (2 * total_subscribers)) / 10.0 END AS quiz_takers_pct
FROM c
