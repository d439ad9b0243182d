-- uses: rates_in_force
WITH islands AS (
    SELECT *, rate_date - row_number() OVER (
        PARTITION BY process_name, base, quote, rate ORDER BY rate_date
    )::INT AS island
    FROM rates_in_force
    WHERE rate IS NOT NULL
)
SELECT process_name, base, quote, min(rate_date) AS first_date, max(rate_date) AS last_date,
       count(*) AS n_days, rate
FROM islands
GROUP BY process_name, base, quote, rate, island
HAVING n_days >= 4
