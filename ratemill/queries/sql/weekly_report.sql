-- Numbers are rounded as they are written, so that 1.005 is a tie and goes up.
-- uses: week_over_week
SELECT process_name, base, quote, week_comparison_text, prev_first_week_day, curr_first_week_day,
       round(COLUMNS('.*_val$')::VARCHAR::DECIMAL(38, 18), 2)::DOUBLE AS '\0', slope
FROM week_over_week
