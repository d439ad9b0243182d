-- uses: expand_date_ranges
WITH islands AS (
    SELECT *, rate_date - dense_rank() OVER (
        PARTITION BY process_name, base_currency, target_currency ORDER BY rate_date
    )::INT AS island
    FROM expand_date_ranges
)
SELECT process_name, base_currency, target_currency, min(rate_date) AS start_date, max(rate_date) AS end_date,
       count(DISTINCT rate_date) AS n_days, count(DISTINCT request_id) AS n_requests, count(*) AS requested_days
FROM islands
GROUP BY process_name, base_currency, target_currency, island
