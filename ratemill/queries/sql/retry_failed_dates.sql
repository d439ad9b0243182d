-- uses: fetch_with_retry
SELECT l.* REPLACE (
    coalesce(r.status, l.status) AS status,
    if(r.status = 'Completed', TIMESTAMPTZ '2025-07-16 00:00:00+00', l.ts_completed) AS ts_completed
)
FROM extract_ledger l LEFT JOIN fetch_with_retry r USING (process_name, extract_date)
