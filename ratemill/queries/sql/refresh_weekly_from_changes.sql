-- uses: updated_versions as rate_versions, week_over_week
SELECT * FROM week_over_week w
WHERE EXISTS (
    FROM keyed_updates v
    WHERE v.process_name = w.process_name AND v.base = w.base AND v.quote = w.quote
      AND v.rate_date BETWEEN w.prev_first_week_day AND w.curr_first_week_day + 6
)
