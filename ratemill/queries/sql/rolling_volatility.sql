-- uses: daily_changes
SELECT c.*, count(*) AS n_changes, stddev_samp(e.change_pct) AS volatility
FROM daily_changes c JOIN daily_changes e USING (process_name, base, quote)
WHERE e.rate_date BETWEEN c.rate_date - 29 AND c.rate_date
GROUP BY ALL
