-- Every reply with its turn among those for the same date, and why it counts as it does.
-- uses: strict_json
SELECT r.*, row_number() OVER (PARTITION BY process_name, extract_date ORDER BY response_id) AS turn,
       CASE WHEN http_status IS NULL THEN 'transport' WHEN http_status <> 200 THEN 'http'
            WHEN text IS NULL THEN 'bad_json' WHEN success THEN 'ok' ELSE 'refused' END AS reason
FROM api_responses r LEFT JOIN strict_json ON body = text
