-- Every feed's requests with the verdict on their date list.
-- uses: request_elements
WITH counts AS (
    SELECT request_id, count(*) AS n_elements, count(*) - count(day) AS n_bad, count(DISTINCT day) AS n_dates
    FROM request_elements
    GROUP BY ALL
)
SELECT r.*,
       CASE WHEN coalesce(additional_info, '') = '' THEN 'no_info'
            WHEN text IS NULL THEN 'bad_json'
            WHEN json_type(document, '$.dates') IS DISTINCT FROM 'ARRAY' THEN 'no_dates'
            WHEN c.n_elements IS NULL THEN 'empty'
            WHEN c.n_bad > 0 THEN 'bad_date'
            ELSE 'ok' END AS verdict,
       coalesce(c.n_elements, 0) AS n_elements, coalesce(c.n_bad, 0) AS n_bad, coalesce(c.n_dates, 0) AS n_dates,
       verdict IN ('ok', 'empty') AS is_valid, status IN ('Requested', 'Failed') AS is_pending
FROM requests r LEFT JOIN strict_json ON additional_info = text LEFT JOIN counts c USING (request_id)
WHERE process_name IN (SELECT process_name FROM feeds)
