SELECT min(request_id) AS request_id, process_name, extract_date,
       if(bool_or(status = 'Completed'), 'Completed', 'Failed') AS status, 1::BIGINT AS record_count,
       first(ts_requested ORDER BY request_id, ts_requested NULLS LAST) AS ts_requested,
       min(ts_completed) FILTER (status = 'Completed') AS ts_completed, count(*) AS n_rows
FROM extract_ledger
GROUP BY process_name, extract_date
