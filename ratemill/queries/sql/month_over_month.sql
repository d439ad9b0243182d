-- uses: rates_in_force
WITH months AS (
    SELECT process_name, base, quote, date_trunc('month', rate_date)::DATE AS curr_month,
           last(rate ORDER BY rate_date) AS last_val, max(rate) AS max_val, avg(rate) AS avg_val
    FROM rates_in_force
    GROUP BY ALL
)
SELECT process_name, base, quote, c.curr_month,
       c.last_val AS curr_last_val, p.last_val AS prev_last_val,
       (c.last_val - p.last_val) / nullif(p.last_val, 0) * 100 AS last_change_pct,
       c.max_val AS curr_max_val, p.max_val AS prev_max_val,
       (c.max_val - p.max_val) / nullif(p.max_val, 0) * 100 AS max_change_pct,
       c.avg_val AS curr_avg_val, p.avg_val AS prev_avg_val,
       (c.avg_val - p.avg_val) / nullif(p.avg_val, 0) * 100 AS avg_change_pct
FROM months c JOIN months p USING (process_name, base, quote)
WHERE last_day(p.curr_month) = c.curr_month - 1
