WITH rules(label, kind, pat) AS (VALUES
  ('Organic', '=', 'organic'), ('Organic', '=', 'direct'),
  ('Website', '=', 'website'), ('Website', '=', 'homepage'), ('Website', '=', 'home'), ('Website', '=', 'web'),
  ('Website', '=', 'site'), ('Website', '=', 'games_website'),
  ('AllHealthy', '=', 'ahcpl1'), ('AllHealthy', '=', 'allhealthy'), ('AllHealthy', '=', 'allhealthy.com'),
  ('TDCPL', '=', 'tdcpl1'), ('TDCPL', '=', 'tdcpl2'), ('TDCPL', '~', 'td_cpl2%'),
  ('LSCPL', '=', 'lscpl1'), ('LSCPL', '=', 'lscpl2'), ('LSCPL', '=', 'ls_cpl2'), ('LSCPL', '=', 'livingsimply'),
  ('LSCPL', '=', 'livingsimply.com'),
  ('Meta', '=', 'facebook'), ('Meta', '=', 'meta'), ('Meta', '=', 'fb'), ('Meta', '=', 'ig'),
  ('IFCPL', '=', 'if'), ('IFCPL', '=', 'ifcpl1'),
  ('Taboola', '=', 'taboola'),
  ('HealthBrief', '=', 'healthbrief'),
  ('SuperAge Quiz', '=', 'superagequiz'), ('SuperAge Quiz', '=', 'longevity_quiz'),
  ('TheAgeist', '=', 'theageist'), ('TheAgeist', '=', 'theageist001'), ('TheAgeist', '=', 'ageist'),
  ('TheAgeist', '~', 'ageist_%'), ('TheAgeist', '~', 'ageistrequest%'),
  ('RRCPL', '=', 'recommendedreads.com'), ('RRCPL', '=', 'rr_cpl2'), ('RRCPL', '~', 'rrcpl1%'),
  ('Campaign Monitor', '=', 'campaign_monitor'),
  ('Welcome Flow', '=', 'welcome flow'), ('Welcome Flow', '=', 'welcome+flow'),
  ('NNCPL', '=', 'nncpl1'), ('NNCPL', '~', 'nn_cpl2%'), ('NNCPL', '~', 'nn1_cpl2%'),
  ('ISCPL', '=', 'is'), ('ISCPL', '=', 'iscpl1'),
  ('AI', '=', 'chatgpt.com'), ('AI', '=', 'perplexity'), ('AI', '=', 'nbot.ai'),
  ('Refind', '=', 'refind'),
  ('SuperAge', '=', 'superage')
), s AS (
  SELECT *, lower(trim(email)) AS email_key, COALESCE(date_subscribed, date_joined) AS joined_at
  FROM subscribers
), rec AS (
  SELECT lower(trim(email)) AS email_key, acquisition_utm_source AS utm_source,
         CAST(timezone('America/Denver', timezone('UTC', acquisition_date)) AS DATE) AS acquired_on
  FROM acquisitions WHERE acquisition_status IN ('added', 'resubscribed')
), j AS (
  SELECT s.*, rec.utm_source, rec.acquired_on FROM s LEFT JOIN rec ON s.email_key = rec.email_key
), canon AS (
  SELECT j.*,
    CASE WHEN utm_source IS NULL OR lower(trim(utm_source)) IN ('', 'none', 'null', '(none)', '(null)', '-', 'n/a') THEN NULL
         ELSE COALESCE((SELECT max(label) FROM rules WHERE (kind = '=' AND pat = lower(trim(j.utm_source)))
                                                        OR (kind = '~' AND lower(trim(j.utm_source)) LIKE pat)),
                       trim(utm_source)) END AS c_utm,
    CASE WHEN sub_source IS NULL OR lower(trim(sub_source)) IN ('', 'none', 'null', '(none)', '(null)', '-', 'n/a') THEN NULL
         ELSE COALESCE((SELECT max(label) FROM rules WHERE (kind = '=' AND pat = lower(trim(j.sub_source)))
                                                        OR (kind = '~' AND lower(trim(j.sub_source)) LIKE pat)),
                       trim(sub_source)) END AS c_sub,
    CASE WHEN source IS NULL OR lower(trim(source)) IN ('', 'none', 'null', '(none)', '(null)', '-', 'n/a') THEN NULL
         ELSE COALESCE((SELECT max(label) FROM rules WHERE (kind = '=' AND pat = lower(trim(j.source)))
                                                        OR (kind = '~' AND lower(trim(j.source)) LIKE pat)),
                       trim(source)) END AS c_src,
    CASE WHEN lower(trim(regexp_extract(url_variables, 'utm_source=([^,&]*)', 1))) = 'meta'
          AND CAST(joined_at AS DATE) >= DATE '2025-11-01' THEN 'Meta' END AS c_meta
  FROM j
), attributed AS (
  SELECT email, email_key, state, joined_at,
         COALESCE(CAST(joined_at AS DATE) < DATE '2026-05-22', false) AS in_base,
         COALESCE(state = 'Active' AND engagement_segment NOT IN ('Ghosts', 'Zombies', 'Dormant'), false) AS is_send_to,
         CASE WHEN state = 'Unsubscribed' THEN date_unsubscribed END AS churned_at,
         date_unsubscribed,
         COALESCE(c_utm, c_meta, CASE WHEN c_sub <> 'Taboola' THEN c_sub END,
                  CASE WHEN c_src <> 'Taboola' THEN c_src END, 'Organic') AS source_label,
         COALESCE(c_utm, c_meta, CASE WHEN c_sub = 'Taboola' THEN trim(sub_source) ELSE c_sub END,
                  CASE WHEN c_src = 'Taboola' THEN trim(source) ELSE c_src END, 'Organic') AS digest_label,
         COALESCE(acquired_on, CAST(joined_at AS DATE)) AS effective_date
  FROM canon
)
, p AS (
  SELECT CAST(date_trunc('month', effective_date) AS DATE) AS cohort_month, source_label,
         date_diff('day', effective_date, CAST(churned_at AS DATE)) AS d FROM attributed
  WHERE in_base AND (date_unsubscribed IS NULL OR CAST(date_unsubscribed AS DATE) < DATE '2026-05-22')
    AND state IN ('Active', 'Unsubscribed')
), g AS (SELECT cohort_month, source_label, count(*) AS total FROM p GROUP BY 1, 2 HAVING count(*) >= 50),
m AS (SELECT range AS month, CASE WHEN range = 12 THEN 365 ELSE 30 * range END AS days FROM range(13)),
a AS (
  SELECT g.cohort_month, g.source_label, m.month, m.days, g.total,
         CASE WHEN m.month = 0 THEN g.total
              ELSE (SELECT count(*) FROM p WHERE p.cohort_month = g.cohort_month AND p.source_label = g.source_label
                    AND (p.d IS NULL OR p.d > m.days)) END AS alive,
         m.month = 0 OR g.cohort_month + CAST(m.days AS INTEGER) <= DATE '2026-05-22' AS mature
  FROM g, m
)
SELECT cohort_month, source_label, CAST(month AS INTEGER) AS month, CAST(days AS INTEGER) AS days, total,
       CASE WHEN mature THEN alive END AS alive,
       CASE WHEN mature THEN ((2000 * alive + total) // (2 * total)) / 10.0 END AS rate
FROM a
