-- uses: unfinished_calls
SELECT process_name, extract_date, n_requests, owner_request_id,
       endpoint || '?date=' || extract_date AS url, process_name || '/' || extract_date || '.json' AS filename,
       CASE WHEN calls_per_minute > 0
            THEN (row_number() OVER (PARTITION BY process_name ORDER BY extract_date) - 1) // calls_per_minute
            ELSE 0 END AS call_minute
FROM unfinished_calls JOIN feeds USING (process_name)
