-- uses: checked_requests
SELECT request_id, process_name, verdict, n_elements, n_bad, n_dates FROM checked_requests WHERE is_pending
