-- uses: date_outcomes
SELECT request_id,
       coalesce(string_agg(day, ',' ORDER BY day) FILTER (initial_status = 'Completed'), '') AS was_completed,
       coalesce(string_agg(day, ',' ORDER BY day) FILTER (initial_status = 'Failed'), '') AS was_failed,
       coalesce(string_agg(day, ',' ORDER BY day) FILTER (initial_status = 'Untracked'), '') AS was_untracked,
       coalesce(string_agg(day, ',' ORDER BY day) FILTER (NOT failed), '') AS now_completed,
       coalesce(string_agg(day, ',' ORDER BY day) FILTER (failed), '') AS now_failed,
       if(bool_or(failed), 'Failed', 'Completed') AS request_status
FROM date_outcomes
WHERE is_valid
GROUP BY request_id
