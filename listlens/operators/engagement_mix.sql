WITH a AS (
  SELECT * FROM subscribers
  WHERE CAST(COALESCE(date_subscribed, date_joined) AS DATE) < DATE '2026-05-22' AND state = 'Active'
), c AS (
  SELECT count(*) AS active,
         count(*) FILTER (WHERE engagement_segment NOT IN ('Ghosts', 'Zombies', 'Dormant')) AS send_to,
         count(*) FILTER (WHERE engagement_segment = 'Zombies') AS zombies,
         count(*) FILTER (WHERE engagement_segment = 'Ghosts') AS ghosts,
         count(*) FILTER (WHERE engagement_segment = 'Dormant') AS dormant
  FROM a
)
SELECT active, send_to, zombies, ghosts, dormant,
       zombies + ghosts + dormant AS disengaged_total,
       greatest(active - send_to - zombies - ghosts - dormant, 0) AS other,
       CASE WHEN active = 0 THEN 0.0 ELSE ((2000 * send_to + active) // (2 * active)) / 10.0 END AS send_to_rate
FROM c
