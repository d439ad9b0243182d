-- uses: rates_in_force
SELECT process_name, base, quote, date_trunc('week', rate_date)::DATE AS first_week_day,
       last(rate ORDER BY rate_date) AS last_val, max(rate) AS max_val, avg(rate) AS avg_val,
       CASE WHEN max(updated_at) >= TIMESTAMPTZ '2025-07-01 00:00:00+00' THEN min(rate) END AS min_val,
       CASE WHEN max(updated_at) >= TIMESTAMPTZ '2025-07-01 00:00:00+00' THEN count(*) END AS n_days
FROM rates_in_force
GROUP BY ALL
