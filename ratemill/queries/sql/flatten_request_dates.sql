-- uses: requested_dates
SELECT request_id, process_name, extract_date, ts_requested FROM requested_dates WHERE is_pending
