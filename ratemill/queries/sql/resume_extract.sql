-- uses: new_ledger_entries
SELECT l.* REPLACE (
    coalesce(a.status, l.status) AS status,
    if(a.status = 'Completed', TIMESTAMPTZ '2025-07-16 00:00:00+00', l.ts_completed) AS ts_completed
)
FROM extract_ledger l LEFT JOIN answered_calls a USING (process_name, extract_date)
UNION ALL
SELECT * FROM new_ledger_entries
