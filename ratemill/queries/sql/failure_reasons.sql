WITH failures AS (
    SELECT *, translate(trim(error_message, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text,
           (request_id, rate_date) IN (
               SELECT (request_id, rate_date) FROM date_tracking WHERE status = 'success'
           ) AS recovered
    FROM date_tracking
    WHERE status = 'failure'
)
SELECT coalesce(nullif(regexp_replace(text, '[0-9]+', '#', 'g'), ''), 'unknown') AS reason, count(*) AS n_rows,
       count(DISTINCT request_id) AS n_requests, count(DISTINCT (request_id, rate_date)) AS n_days,
       count(DISTINCT (request_id, rate_date)) FILTER (recovered) AS n_recovered
FROM failures
GROUP BY ALL
