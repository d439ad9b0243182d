-- uses: wide_versions, rates_in_force
WITH cells AS (
    SELECT DISTINCT ON (process_name, quote, rate_date) * FROM wide_versions
    ORDER BY updated_at DESC NULLS LAST, rate DESC NULLS LAST
)
SELECT process_name, quote, rate_date, w.rate AS wide_rate, l.rate AS long_rate,
       CASE WHEN w.rate IS NULL THEN 'wide_null' WHEN l.rate IS NULL THEN 'long_null' ELSE 'differs' END AS finding
FROM cells w JOIN rates_in_force l USING (process_name, base, quote, rate_date)
WHERE w.rate IS DISTINCT FROM l.rate
