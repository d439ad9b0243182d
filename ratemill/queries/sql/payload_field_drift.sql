-- uses: strict_json
WITH fields AS (
    SELECT text, entry.key AS field_name, entry.type
    FROM strict_json, json_each(document) entry
    WHERE json_type(document) = 'OBJECT'
    UNION ALL
    SELECT text, '$', json_type(document) FROM strict_json WHERE json_type(document) <> 'OBJECT'
)
SELECT field_name,
       CASE WHEN type = 'VARCHAR' THEN 'string' WHEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(type) END AS json_type,
       count(*) AS n_documents, min(last_modified) AS first_seen, max(last_modified) AS last_seen
FROM raw_rates JOIN fields ON data = text
GROUP BY ALL
