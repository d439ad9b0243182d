-- uses: refetched_versions as rate_versions, week_over_week
SELECT process_name, base, quote, curr_first_week_day, curr_last_val, prev_last_val, slope FROM week_over_week
