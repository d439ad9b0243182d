WITH used AS (
    SELECT 'rates' AS table_name, 'base' AS column_name, base AS code, process_name FROM rates
    UNION ALL SELECT 'rates', 'quote', quote, process_name FROM rates
    UNION ALL SELECT 'range_requests', 'base_currency', base_currency, process_name FROM range_requests
    UNION ALL SELECT 'range_requests', 'target_currency', target_currency, process_name FROM range_requests
)
SELECT table_name, column_name, code, count(*) AS n_rows, count(DISTINCT process_name) AS n_processes
FROM used
WHERE code NOT IN (SELECT code FROM currencies)
GROUP BY ALL
