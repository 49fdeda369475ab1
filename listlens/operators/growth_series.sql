WITH g AS (SELECT * FROM growth_history WHERE snapshot_date <= DATE '2026-05-22'),
tagged AS (
  SELECT 'day' AS grain, snapshot_date AS bucket, * FROM g WHERE snapshot_date >= DATE '2026-05-22' - 120
  UNION ALL
  SELECT 'week', CAST(date_trunc('week', snapshot_date) AS DATE), * FROM g WHERE snapshot_date >= DATE '2026-05-22' - 364
  UNION ALL
  SELECT 'month', CAST(date_trunc('month', snapshot_date) AS DATE), * FROM g
  WHERE snapshot_date >= CAST(DATE '2026-05-22' - INTERVAL 36 MONTH AS DATE)
)
SELECT grain, bucket, sum(COALESCE(gained, 0)) AS new_subs, sum(COALESCE(lost, 0)) AS unsubs,
       COALESCE(arg_max(total_active, (snapshot_date, COALESCE(total_active, -9223372036854775807))), 0) AS active_count
FROM tagged GROUP BY grain, bucket
