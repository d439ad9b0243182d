-- uses: answered_calls
SELECT process_name, extract_date, http_status, body, error, status FROM answered_calls
