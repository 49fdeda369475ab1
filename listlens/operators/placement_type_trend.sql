SELECT CAST(date_trunc('week', issue_date) AS DATE) AS week_start,
       COALESCE(NULLIF(lower(trim(type)), ''), 'unknown') AS type_label, count(*) AS placements,
       COALESCE(sum(unique_clicks), 0) AS unique_clicks, COALESCE(sum(non_unique_clicks), 0) AS total_clicks,
       ((20 * COALESCE(sum(unique_clicks), 0) + count(*)) // (2 * count(*))) / 10.0 AS avg_unique
FROM placements GROUP BY 1, 2 ORDER BY 1, 2
