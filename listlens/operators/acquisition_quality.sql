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
, people AS (SELECT * FROM attributed WHERE in_base AND email IS NOT NULL AND trim(email) <> ''),
clicks AS (
  SELECT lower(trim(email)) AS k, CAST(clicked_at AS DATE) AS d FROM click_events
  WHERE clicked_at IS NOT NULL AND email IS NOT NULL AND trim(email) <> ''
), w("window", n) AS (VALUES ('all', NULL), ('30', 30), ('60', 60), ('90', 90)),
per AS (
  SELECT w."window", p.source_label, p.state, p.date_unsubscribed, p.effective_date,
         (SELECT count(*) FROM clicks c WHERE c.k = p.email_key AND (w.n IS NULL OR c.d >= DATE '2026-05-22' - CAST(w.n AS INTEGER))) AS clicks
  FROM people p, w
  WHERE w.n IS NULL OR p.effective_date >= DATE '2026-05-22' - CAST(w.n AS INTEGER)
), agg AS (
  SELECT "window", source_label, count(*) AS subscribers, count(*) FILTER (WHERE clicks > 0) AS clickers,
         sum(clicks) AS clicks,
         count(*) FILTER (WHERE state = 'Unsubscribed' AND date_unsubscribed IS NOT NULL
                          AND date_diff('day', effective_date, CAST(date_unsubscribed AS DATE)) <= 30) AS churned_30d,
         count(*) FILTER (WHERE state = 'Unsubscribed' AND date_unsubscribed IS NOT NULL
                          AND date_diff('day', effective_date, CAST(date_unsubscribed AS DATE)) <= 60) AS churned_60d,
         count(*) FILTER (WHERE state = 'Unsubscribed' AND date_unsubscribed IS NOT NULL
                          AND date_diff('day', effective_date, CAST(date_unsubscribed AS DATE)) <= 90) AS churned_90d
  FROM per GROUP BY 1, 2
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY "window" ORDER BY subscribers DESC, source_label) AS rn FROM agg
)
SELECT "window", source_label, subscribers, clickers, clicks,
       ((200 * clicks + subscribers) // (2 * subscribers)) / 100.0 AS avg_clicks_per_subscriber,
       ((2000 * clickers + subscribers) // (2 * subscribers)) / 10.0 AS clicker_rate,
       churned_30d, churned_60d, churned_90d,
       ((2000 * churned_30d + subscribers) // (2 * subscribers)) / 10.0 AS churn_30d_rate,
       ((2000 * churned_60d + subscribers) // (2 * subscribers)) / 10.0 AS churn_60d_rate,
       ((2000 * churned_90d + subscribers) // (2 * subscribers)) / 10.0 AS churn_90d_rate
FROM ranked WHERE rn <= 12
