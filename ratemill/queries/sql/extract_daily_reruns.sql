-- uses: requested_dates, classified_replies
WITH first_success AS (
    SELECT process_name, extract_date, min(turn) AS turn FROM classified_replies WHERE reason = 'ok' GROUP BY ALL
), needed AS (
    SELECT request_id, max(coalesce(turn, 8)) AS turn
    FROM requested_dates LEFT JOIN first_success USING (process_name, extract_date)
    WHERE initial_status <> 'Completed'
    GROUP BY ALL
), outcomes AS (
    SELECT request_id, ts_completed, coalesce(turn, 1) AS run, is_valid AND run <= 7 AS done
    FROM checked_requests LEFT JOIN needed USING (request_id)
    WHERE is_pending
)
SELECT request_id, if(done, 'Completed', 'Failed') AS status, if(done, run, 7)::INT AS runs,
       if(done, TIMESTAMPTZ '2025-07-15 00:00:00+00' + to_hours(24 * run), ts_completed) AS ts_completed
FROM outcomes
