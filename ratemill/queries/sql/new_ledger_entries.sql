-- uses: answered_calls
SELECT owner_request_id AS request_id, process_name, extract_date, status, 1::BIGINT AS record_count, ts_requested,
       if(status = 'Completed', TIMESTAMPTZ '2025-07-16 00:00:00+00', NULL) AS ts_completed
FROM answered_calls
WHERE initial_status = 'Untracked'
