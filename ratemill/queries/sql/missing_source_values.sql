SELECT process_name, 'id' AS column_name, count(*) AS n_rows FROM rates_wide WHERE id IS NULL GROUP BY process_name
UNION ALL
SELECT process_name, 'date_val', count(*) FROM rates_wide WHERE date_val IS NULL GROUP BY process_name
