-- The entries of each strict text's quotes object.
-- uses: strict_json
SELECT text, entry.key AS pair_key, entry.type = 'NULL' AS is_null,
       CASE WHEN entry.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN try_cast(entry.value AS DOUBLE) END AS number
FROM strict_json, json_each(quotes) entry
