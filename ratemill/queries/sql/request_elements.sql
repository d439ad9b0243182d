-- The elements of each request's date list, and the day that each names.
-- uses: strict_json
WITH elements AS (
    SELECT request_id, item.key::INT AS position, if(item.type = 'VARCHAR', item.value ->> '$', NULL) AS written
    FROM requests JOIN strict_json ON additional_info = text, json_each(document, '$.dates') item
    WHERE json_type(document, '$.dates') = 'ARRAY'
)
SELECT *,
       if(regexp_full_match(written, '\d{4}-\d\d-\d\d') AND written >= '0001', try_cast(written AS DATE), NULL) AS day
FROM elements
