-- Each document with the process and the day that its file name gives; the day is null for a bad name.
-- uses: raw_documents
SELECT *, split_part(filename, '/', 1) AS process_name,
       CASE WHEN regexp_full_match(filename, '[^/]+/\d{4}-\d\d-\d\d\.json') AND filename NOT LIKE '%/0000%'
            THEN try_cast(split_part(filename, '/', 2)[:10] AS DATE) END AS day
FROM raw_documents
