-- uses: named_documents, quote_entries
WITH checked AS (
    SELECT *, CASE WHEN day IS NULL THEN 'bad_filename' WHEN success IS NOT TRUE THEN 'not_successful'
                   WHEN data NOT IN (SELECT text FROM quote_entries) THEN 'no_quotes' END AS fault
    FROM named_documents LEFT JOIN strict_json ON data = text
)
SELECT filename, last_modified, NULL::VARCHAR AS pair_key, fault AS reason FROM checked WHERE fault IS NOT NULL
UNION ALL
SELECT filename, last_modified, pair_key, if(regexp_full_match(pair_key, '[A-Z]{6}'), 'bad_value', 'bad_pair')
FROM checked JOIN quote_entries USING (text)
WHERE fault IS NULL AND NOT (regexp_full_match(pair_key, '[A-Z]{6}') AND (is_null OR number IS NOT NULL))
