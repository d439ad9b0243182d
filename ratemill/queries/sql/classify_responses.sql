-- uses: classified_replies
SELECT response_id, process_name, extract_date, if(reason = 'ok', 'Completed', 'Failed') AS status, reason
FROM classified_replies
