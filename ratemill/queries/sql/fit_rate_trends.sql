-- uses: rates_in_force
WITH points AS (
    SELECT *, ln(rate) AS y, rate_date - max(rate_date) OVER (PARTITION BY process_name, base, quote) AS x
    FROM rates_in_force
    WHERE rate > 0
)
SELECT process_name, base, quote, count(*) AS n_days, max(rate_date) AS last_date,
       if(min(rate) = max(rate), 0, regr_slope(y, x)) AS daily_trend,
       if(min(rate) = max(rate), NULL, regr_r2(y, x)) AS r_squared,
       if(min(rate) = max(rate), max(rate), exp(regr_intercept(y, x) + 7 * regr_slope(y, x))) AS projected_rate
FROM points
GROUP BY ALL
HAVING n_days >= 3
