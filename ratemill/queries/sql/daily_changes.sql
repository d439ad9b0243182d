-- Unrounded changes between positive rates of consecutive days.
-- uses: rates_in_force
SELECT process_name, base, quote, c.rate_date, (c.rate - p.rate) / p.rate * 100 AS change_pct
FROM rates_in_force c JOIN rates_in_force p USING (process_name, base, quote)
WHERE p.rate_date = c.rate_date - 1 AND c.rate > 0 AND p.rate > 0
