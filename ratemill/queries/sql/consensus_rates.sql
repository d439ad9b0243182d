-- uses: rates_in_force
SELECT base, quote, rate_date, count(*) AS n_feeds, median(rate) AS median_rate,
       min(rate) AS min_rate, max(rate) AS max_rate, (max_rate - min_rate) / median_rate * 100 AS spread_pct
FROM rates_in_force
WHERE rate > 0
GROUP BY base, quote, rate_date
