-- The next run's calls, each with its first reply.
-- uses: unfinished_calls, classified_replies
SELECT *, if(reason = 'ok', 'Completed', 'Failed') AS status
FROM unfinished_calls LEFT JOIN (FROM classified_replies WHERE turn = 1) USING (process_name, extract_date)
