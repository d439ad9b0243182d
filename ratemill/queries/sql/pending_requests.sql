-- uses: request_elements
WITH lists AS (
    SELECT request_id, count(position) AS n_dates, coalesce(string_agg(written, ',' ORDER BY position), '') AS dates
    FROM requests JOIN strict_json ON additional_info = text LEFT JOIN request_elements USING (request_id)
    WHERE json_type(document, '$.dates') = 'ARRAY'
    GROUP BY ALL
    HAVING count(position) = count(written)
)
SELECT request_id, status, ts_requested, n_dates, dates
FROM requests LEFT JOIN lists USING (request_id)
WHERE process_name = 'usd_history' AND status IN ('Requested', 'Failed')
