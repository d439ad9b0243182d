-- Each unfinished date is called up to its first good reply, and four times at most.
-- uses: unfinished_calls, classified_replies
WITH turns AS (
    SELECT process_name, extract_date, unnest(range(1, coalesce(min(turn), 4) + 1)) AS turn
    FROM unfinished_calls
    LEFT JOIN (FROM classified_replies WHERE reason = 'ok' AND turn <= 4) USING (process_name, extract_date)
    GROUP BY process_name, extract_date
)
SELECT process_name, extract_date, turn::INT AS attempt, endpoint || '?date=' || extract_date AS url, http_status,
       if(http_status IS NOT NULL, coalesce(strlen(body), 0), NULL) AS body_bytes,
       reason IS NOT DISTINCT FROM 'ok' AS succeeded
FROM turns JOIN feeds USING (process_name) LEFT JOIN classified_replies USING (process_name, extract_date, turn)
