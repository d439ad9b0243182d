-- The texts that are strict JSON. DuckDB alone would let trailing commas, NaN and repeated keys pass.
-- uses: json_texts
WITH parsed AS (
    SELECT text, try_cast(text AS JSON) AS document FROM json_texts
    WHERE NOT regexp_matches(regexp_replace(text, '"(\\.|[^"\\])*"', '0', 'g'), '(?i),\s*[\]}]|nan|inf')
), repeating AS (
    SELECT text FROM parsed, json_tree(document) node GROUP BY text, node.parent, node.key HAVING count(*) > 1
)
SELECT text, document, coalesce((document -> '$.success')::VARCHAR = 'true', false) AS success,
       if(json_type(document, '$.quotes') = 'OBJECT', document -> '$.quotes', NULL) AS quotes
FROM parsed ANTI JOIN repeating USING (text)
WHERE document IS NOT NULL
