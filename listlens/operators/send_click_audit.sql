-- All names of the three sources, NULL being one of them.
WITH names AS (SELECT name FROM campaigns UNION SELECT issue_name FROM click_events UNION SELECT issue_name FROM placements)
SELECT n.name,
       (SELECT count(*) FROM campaigns c WHERE c.name IS NOT DISTINCT FROM n.name) AS sends,
       (SELECT sum(clicks)::BIGINT FROM campaigns c WHERE c.name IS NOT DISTINCT FROM n.name) AS reported_clicks,
       (SELECT count(*) FROM click_events e WHERE e.issue_name IS NOT DISTINCT FROM n.name) AS events,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM click_events) e WHERE e.issue_name IS NOT DISTINCT FROM n.name) AS distinct_events,
       (SELECT sum(non_unique_clicks)::BIGINT FROM placements p WHERE p.issue_name IS NOT DISTINCT FROM n.name) AS placement_clicks
FROM names n
