-- uses: unpivot_rates
SELECT 'usd' || lower(code) AS column_name, count(quote) - count(rate) AS n_null, count(rate) AS n_filled,
       count(*) FILTER (rate <= 0) AS n_not_positive, min(rate) AS min_rate, max(rate) AS max_rate,
       min(rate_date) FILTER (rate IS NOT NULL) AS first_date, max(rate_date) FILTER (rate IS NOT NULL) AS last_date
FROM currencies LEFT JOIN unpivot_rates ON code = quote
WHERE code <> 'USD'
GROUP BY ALL
