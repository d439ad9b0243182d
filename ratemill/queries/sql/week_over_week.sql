-- uses: weekly_stats
SELECT process_name, base, quote,
       p.first_week_day || '/' || c.first_week_day AS week_comparison_text,
       p.first_week_day AS prev_first_week_day, c.first_week_day AS curr_first_week_day,
       c.last_val AS curr_last_val, p.last_val AS prev_last_val, p.last_val - c.last_val AS diff_last_val,
       diff_last_val / nullif(p.last_val, 0) * 100 AS percentage_diff_last_val,
       c.max_val AS curr_max_val, p.max_val AS prev_max_val, p.max_val - c.max_val AS diff_max_val,
       diff_max_val / nullif(p.max_val, 0) * 100 AS percentage_diff_max_val,
       c.avg_val AS curr_avg_val, p.avg_val AS prev_avg_val, p.avg_val - c.avg_val AS diff_avg_val,
       diff_avg_val / nullif(p.avg_val, 0) * 100 AS percentage_diff_avg_val,
       CASE sign(diff_last_val) WHEN 1 THEN 'INCREASE' WHEN -1 THEN 'DECREASE' ELSE 'SAME' END AS slope,
       c.max_updated_at AS last_updated_run
FROM weekly_stats c JOIN weekly_stats p USING (process_name, base, quote)
WHERE p.first_week_day = c.first_week_day - 7
