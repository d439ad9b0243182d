-- uses: rates_in_force, quote_entries
WITH quotes AS (
    SELECT text, pair_key, number FROM quote_entries JOIN strict_json USING (text)
    WHERE success AND (is_null OR number IS NOT NULL)
), documented AS (
    SELECT process_name, base, quote, rate_date, rate, count(filename) AS n_documents, count(pair_key) AS n_quoting,
           max(last_modified) FILTER (pair_key IS NOT NULL AND number IS NOT DISTINCT FROM rate) AS confirmed_at
    FROM rates_in_force
    LEFT JOIN raw_rates ON filename = process_name || '/' || rate_date || '.json'
    LEFT JOIN quotes ON text = data AND pair_key = base || quote
    GROUP BY ALL
), fetched AS (
    SELECT process_name, extract_date AS rate_date, min(request_id) AS request_id
    FROM extract_ledger WHERE status = 'Completed' GROUP BY ALL
)
SELECT process_name, base, quote, rate_date, rate, n_documents,
       CASE WHEN n_documents = 0 THEN 'no_document' WHEN n_quoting = 0 THEN 'not_quoted'
            WHEN confirmed_at IS NULL THEN 'differs' ELSE 'confirmed' END AS evidence,
       confirmed_at, request_id
FROM documented LEFT JOIN fetched USING (process_name, rate_date)
