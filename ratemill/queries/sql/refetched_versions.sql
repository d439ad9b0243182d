-- The stored versions, with the quotes of the next run's payloads in place of those under the same key.
-- uses: answered_calls, quote_entries
WITH fetched AS (
    SELECT process_name, pair_key[:3] AS base, pair_key[4:] AS quote, extract_date AS rate_date, number AS rate
    FROM answered_calls JOIN quote_entries ON body = text
    WHERE status = 'Completed' AND regexp_full_match(pair_key, '[A-Z]{6}') AND (is_null OR number IS NOT NULL)
)
SELECT * FROM rates ANTI JOIN fetched USING (process_name, base, quote, rate_date)
UNION ALL BY NAME
SELECT * FROM fetched
