-- uses: range_days, rates_in_force
SELECT request_id, rate_date, updated_at IS NOT NULL AS found, rate, updated_at
FROM range_days LEFT JOIN rates_in_force USING (process_name, base, quote, rate_date)
