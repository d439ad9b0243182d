-- The numbers quoted by the first reply for each process and day, where that reply is good.
-- uses: classified_replies, quote_entries
SELECT process_name, extract_date AS rate_date, pair_key, number AS rate
FROM classified_replies JOIN quote_entries ON body = text
WHERE turn = 1 AND reason = 'ok' AND number IS NOT NULL
