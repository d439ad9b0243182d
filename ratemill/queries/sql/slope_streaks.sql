-- uses: week_over_week
WITH islands AS (
    SELECT *, curr_first_week_day - 7 * row_number() OVER (
        PARTITION BY process_name, base, quote, slope ORDER BY curr_first_week_day
    )::INT AS island
    FROM week_over_week
)
SELECT process_name, base, quote, min(curr_first_week_day) AS first_week, max(curr_first_week_day) AS last_week,
       slope, count(*) AS n_weeks,
       first(prev_last_val ORDER BY curr_first_week_day) AS from_val,
       last(curr_last_val ORDER BY curr_first_week_day) AS to_val
FROM islands
GROUP BY process_name, base, quote, slope, island
