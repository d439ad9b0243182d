-- uses: weekly_stats
SELECT process_name, base, quote, rate_date, rate, first_week_day, last_val AS last_weekly_value
FROM rates_in_force JOIN weekly_stats USING (process_name, base, quote)
WHERE first_week_day = date_trunc('week', rate_date)::DATE
