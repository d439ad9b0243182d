-- Weekly measures of the wide source's peso column, in which every dated row counts.
SELECT process_name, 'USD' AS base, 'MXN' AS quote, date_trunc('week', date_val)::DATE AS first_week_day,
       last(usdmxn ORDER BY date_val, updated_at NULLS FIRST, usdmxn NULLS FIRST) AS last_val,
       max(usdmxn) AS max_val, avg(usdmxn) AS avg_val, max(updated_at) AS max_updated_at
FROM rates_wide
WHERE date_val IS NOT NULL
GROUP BY ALL
