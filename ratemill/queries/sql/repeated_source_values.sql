SELECT 'id' AS column_name, id::VARCHAR AS value, count(*) AS n_rows, NULL::VARCHAR AS process_name
FROM rates_wide GROUP BY id HAVING count(id) > 1
UNION ALL
SELECT 'date_val', date_val::VARCHAR, count(*), process_name
FROM rates_wide GROUP BY process_name, date_val HAVING count(date_val) > 1
