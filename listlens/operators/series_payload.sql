WITH g AS (
  SELECT CAST(date_trunc('month', snapshot_date) AS DATE) AS bucket, sum(COALESCE(gained, 0)) AS new_subs,
         sum(COALESCE(lost, 0)) AS unsubs,
         COALESCE(arg_max(total_active, (snapshot_date, COALESCE(total_active, -9223372036854775807))), 0) AS active_count
  FROM growth_history
  WHERE snapshot_date <= DATE '2026-05-22' AND snapshot_date >= CAST(DATE '2026-05-22' - INTERVAL 36 MONTH AS DATE)
  GROUP BY 1
)
SELECT list(strftime(bucket, '%Y-%m-%d') ORDER BY bucket) AS labels, list(new_subs ORDER BY bucket) AS new_subs,
       list(unsubs ORDER BY bucket) AS unsubs, list(active_count ORDER BY bucket) AS active_count
FROM g
