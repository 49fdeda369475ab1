SELECT count(*) AS total_clickers,
       count(*) FILTER (WHERE unique_clicks = 1) AS bucket_1,
       count(*) FILTER (WHERE unique_clicks BETWEEN 2 AND 5) AS bucket_2_5,
       count(*) FILTER (WHERE unique_clicks BETWEEN 6 AND 10) AS bucket_6_10,
       count(*) FILTER (WHERE unique_clicks BETWEEN 11 AND 20) AS bucket_11_20,
       count(*) FILTER (WHERE unique_clicks > 20) AS bucket_20_plus
FROM click_totals
