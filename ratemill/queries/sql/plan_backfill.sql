-- uses: missing_days
WITH islands AS (
    SELECT *, rate_date - row_number() OVER (PARTITION BY process_name, base, quote ORDER BY rate_date)::INT AS island
    FROM missing_days
)
SELECT process_name, base, quote, min(rate_date) AS start_date, max(rate_date) AS end_date, count(*) AS n_days,
       known IS NULL AS new_pair
FROM islands
LEFT JOIN (SELECT DISTINCT process_name, base, quote, true AS known FROM rates) USING (process_name, base, quote)
GROUP BY process_name, base, quote, island, known
