WITH g AS (SELECT * FROM growth_history WHERE snapshot_date <= DATE '2026-05-22'),
tagged AS (
  SELECT 'day' AS grain, snapshot_date AS bucket, gained, lost FROM g WHERE snapshot_date >= DATE '2026-05-22' - 120
  UNION ALL
  SELECT 'week', CAST(date_trunc('week', snapshot_date) AS DATE), gained, lost FROM g WHERE snapshot_date >= DATE '2026-05-22' - 364
  UNION ALL
  SELECT 'month', CAST(date_trunc('month', snapshot_date) AS DATE), gained, lost FROM g
  WHERE snapshot_date >= CAST(DATE '2026-05-22' - INTERVAL 36 MONTH AS DATE)
), s AS (
  SELECT grain, bucket, sum(COALESCE(gained, 0)) AS new_subs, sum(COALESCE(lost, 0)) AS unsubs FROM tagged GROUP BY 1, 2
), r AS (SELECT *, row_number() OVER (PARTITION BY grain ORDER BY bucket DESC) AS rn FROM s)
SELECT grain, bucket, new_subs, unsubs, new_subs - unsubs AS net FROM r WHERE rn <= 12
