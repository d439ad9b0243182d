-- uses: date_outcomes
SELECT request_id, process_name, count(day) AS n_failed,
       coalesce(string_agg(day, ',' ORDER BY day), '') AS failed_dates,
       if(is_valid, string_agg(DISTINCT cause, ',' ORDER BY cause), 'invalid_request') AS causes
FROM date_outcomes
WHERE failed OR NOT is_valid
GROUP BY request_id, process_name, is_valid
