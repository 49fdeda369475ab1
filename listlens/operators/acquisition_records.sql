SELECT lower(trim(email)) AS email_key, acquisition_utm_source AS utm_source,
       CAST(timezone('America/Denver', timezone('UTC', acquisition_date)) AS DATE) AS acquired_on
FROM acquisitions WHERE acquisition_status IN ('added', 'resubscribed')
