-- uses: missing_days, first_quotes
SELECT process_name, base, quote, rate_date, rate, TIMESTAMPTZ '2025-07-16 00:00:00+00' AS updated_at
FROM missing_days JOIN first_quotes USING (process_name, rate_date)
WHERE pair_key = base || quote
