-- uses: compact_ledger, classified_replies
SELECT process_name, extract_date, if(count(turn) > 0, 'Completed', 'Failed') AS status,
       coalesce(min(turn), 4)::INT AS calls, [0, 300, 900, 2100][calls]::BIGINT AS wait_seconds,
       min(response_id) AS response_id
FROM compact_ledger l
LEFT JOIN (FROM classified_replies WHERE reason = 'ok' AND turn <= 4) USING (process_name, extract_date)
WHERE l.status = 'Failed'
GROUP BY process_name, extract_date
