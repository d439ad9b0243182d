WITH timed AS (
    SELECT *, CASE WHEN status = 'Completed' AND ts_completed >= ts_requested
                   THEN (epoch_us(ts_completed) - epoch_us(ts_requested)) / 1e6 END AS seconds
    FROM requests SEMI JOIN feeds USING (process_name)
    WHERE ts_requested IS NOT NULL
)
SELECT process_name, date_trunc('month', make_timestamp(epoch_us(ts_requested)))::DATE AS request_month,
       count(*) AS n_requests, count(*) FILTER (status = 'Completed') AS n_completed,
       count(*) FILTER (status = 'Failed') AS n_failed, count(*) FILTER (status = 'Requested') AS n_waiting,
       median(seconds) AS median_seconds, max(seconds) AS max_seconds,
       min(ts_requested) FILTER (status IN ('Failed', 'Requested')) AS oldest_open
FROM timed
GROUP BY ALL
