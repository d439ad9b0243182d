-- uses: rates_in_force
SELECT process_name, base, quote, p.rate_date AS prev_date, c.rate_date, p.rate AS prev_rate, c.rate,
       round(((c.rate - p.rate) / nullif(p.rate, 0) * 100)::VARCHAR::DECIMAL(38, 18), 2)::DOUBLE AS prc_change
FROM rates_in_force c JOIN rates_in_force p USING (process_name, base, quote)
WHERE p.rate_date = c.rate_date - 1
