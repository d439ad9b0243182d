-- uses: rates_in_force
SELECT process_name, base, quote, date_trunc('week', rate_date)::DATE AS first_week_day,
       last(rate ORDER BY rate_date) AS last_val, max(rate) AS max_val, avg(rate ORDER BY rate_date) AS avg_val,
       count(*) AS n_days, max(updated_at) AS max_updated_at
FROM rates_in_force
GROUP BY ALL
