-- uses: classified_replies
SELECT process_name, extract_date, count(*) OVER w AS n_failures, response_id, http_status,
       coalesce(body, error, '') AS error_text
FROM classified_replies
WHERE reason <> 'ok'
WINDOW w AS (PARTITION BY process_name, extract_date)
QUALIFY response_id = max(response_id) OVER w
