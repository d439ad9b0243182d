-- uses: requested_dates
SELECT request_id, process_name, count(*) AS n_dates,
       count(*) FILTER (initial_status = 'Failed') AS n_failed,
       count(*) FILTER (initial_status = 'Untracked') AS n_untracked,
       min(extract_date) FILTER (initial_status <> 'Completed') AS first_open_date
FROM requested_dates
WHERE request_status = 'Completed'
GROUP BY ALL
HAVING n_failed + n_untracked > 0
