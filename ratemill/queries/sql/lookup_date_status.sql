-- uses: requested_dates
SELECT request_id, process_name, extract_date, initial_status FROM requested_dates WHERE is_pending
