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
)
SELECT raw,
       CASE WHEN lower(trim(raw)) IN ('', 'none', 'null', '(none)', '(null)', '-', 'n/a') THEN NULL
            ELSE COALESCE((SELECT max(label) FROM rules WHERE (kind = '=' AND pat = lower(trim(v.raw)))
                                                           OR (kind = '~' AND lower(trim(v.raw)) LIKE pat)),
                          trim(raw)) END AS label
FROM (SELECT source AS raw FROM subscribers UNION SELECT sub_source FROM subscribers
      UNION SELECT acquisition_utm_source FROM acquisitions) v
WHERE raw IS NOT NULL
