SELECT name, sent_at, CAST(sent_at AS DATE) AS sent_date, CAST(isodow(sent_at) AS INTEGER) AS isodow, recipients,
       COALESCE(CAST(sent_at AS DATE) < DATE '2026-05-22' AND recipients > 95, false) AS is_standard,
       COALESCE(CAST(sent_at AS DATE) <= DATE '2026-05-20' AND recipients > 95, false) AS is_launched,
       COALESCE(CAST(sent_at AS DATE) < DATE '2026-05-22' AND recipients >= 200000, false) AS is_mass,
       COALESCE(recipients > 95, false) AS is_any_date
FROM campaigns WHERE sent_at IS NOT NULL
