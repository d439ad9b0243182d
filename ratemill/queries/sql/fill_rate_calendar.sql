-- uses: rates_in_force
WITH spans AS (
    SELECT process_name, base, quote, min(rate_date) FILTER (rate > 0) AS first_date, max(rate_date) AS last_date
    FROM rates_in_force
    GROUP BY ALL
), calendar AS (
    SELECT process_name, base, quote, first_date + unnest(range(last_date - first_date + 1))::INT AS rate_date
    FROM spans
)
SELECT c.*, g.rate, g.rate_date AS source_date, (c.rate_date - g.rate_date)::INT AS age_days
FROM calendar c ASOF JOIN (FROM rates_in_force WHERE rate > 0) g USING (process_name, base, quote, rate_date)
