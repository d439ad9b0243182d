-- The distinct dates of every valid request, and what the ledger says of each.
-- uses: checked_requests
SELECT d.*,
       CASE WHEN count(l.status) = 0 THEN 'Untracked' WHEN bool_or(l.status = 'Completed') THEN 'Completed'
            ELSE 'Failed' END AS initial_status
FROM (
    SELECT request_id, process_name, day AS extract_date, ts_requested, status AS request_status, is_pending
    FROM checked_requests JOIN request_elements USING (request_id)
    WHERE is_valid
) d LEFT JOIN extract_ledger l USING (process_name, extract_date)
GROUP BY ALL
