-- uses: week_over_week
SELECT process_name, curr_first_week_day,
       row_number() OVER (
           PARTITION BY process_name, curr_first_week_day ORDER BY abs(percentage_diff_last_val) DESC, base, quote
       )::INT AS place,
       base, quote, prev_last_val, curr_last_val, percentage_diff_last_val
FROM week_over_week
WHERE curr_last_val > 0 AND prev_last_val > 0
QUALIFY place <= 5
