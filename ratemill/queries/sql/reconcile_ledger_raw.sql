-- uses: named_documents, compact_ledger
WITH kept AS (
    SELECT process_name, day AS extract_date, count(*) AS n FROM named_documents WHERE day IS NOT NULL GROUP BY ALL
)
SELECT process_name, extract_date,
       CASE WHEN n IS NULL AND status = 'Completed' THEN 'missing_document'
            WHEN n > 0 AND status = 'Failed' THEN 'marked_failed'
            WHEN status IS NULL THEN 'untracked' END AS finding,
       coalesce(n, 0) AS n_documents, coalesce(n_rows, 0) AS n_ledger_rows
FROM kept FULL JOIN (FROM compact_ledger SEMI JOIN kept USING (process_name)) USING (process_name, extract_date)
WHERE finding IS NOT NULL
