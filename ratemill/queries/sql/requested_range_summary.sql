-- uses: requested_pair_rates
SELECT request_id, count(*) AS days_wanted, count(rate) AS days_rated,
       arg_min(rate, rate_date) AS first_val, arg_max(rate, rate_date) AS last_val,
       max(rate) AS max_val, avg(rate) AS avg_val, (last_val - first_val) / nullif(first_val, 0) * 100 AS prc_change
FROM requested_pair_rates
GROUP BY request_id
