-- uses: requested_dates
SELECT process_name, extract_date, count(*) AS n_requests, min(request_id) AS owner_request_id,
       first(ts_requested ORDER BY request_id) AS ts_requested, initial_status
FROM requested_dates
WHERE is_pending AND initial_status <> 'Completed'
GROUP BY ALL
