-- Every pending request with each of its dates after the fetch; one row of nulls if it has none.
-- uses: answered_calls
SELECT request_id, process_name, is_valid, extract_date::VARCHAR AS day, d.initial_status,
       coalesce(a.status = 'Failed', false) AS failed,
       CASE WHEN response_id IS NULL THEN 'no_reply' ELSE coalesce('http_' || http_status, 'transport') END AS cause
FROM checked_requests r
LEFT JOIN requested_dates d USING (request_id, process_name)
LEFT JOIN answered_calls a USING (process_name, extract_date)
WHERE r.is_pending
