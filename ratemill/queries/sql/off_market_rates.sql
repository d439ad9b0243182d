-- uses: consensus_rates
SELECT process_name, base, quote, rate_date, rate, n_feeds, median_rate,
       (rate - median_rate) / median_rate * 100 AS deviation_pct
FROM rates_in_force JOIN consensus_rates USING (base, quote, rate_date)
WHERE n_feeds >= 3 AND abs(deviation_pct) > 5
