-- uses: weekly_comparison_usdmxn
WITH cells AS (
    SELECT 'rates_wide' AS table_name, 'id' AS column_name, '' AS scope, id::VARCHAR AS value FROM rates_wide
    UNION ALL SELECT 'rates_wide', 'date_val', process_name, date_val::VARCHAR FROM rates_wide
    UNION ALL SELECT 'weekly', 'week_comparison_text', process_name, week_comparison_text FROM weekly_comparison_usdmxn
), declared AS (
    SELECT *, unnest(['unique', 'not_null']) AS check_name
    FROM (VALUES ('rates_wide', 'id'), ('rates_wide', 'date_val'), ('weekly', 'week_comparison_text'))
         AS checked(table_name, column_name)
)
SELECT table_name, column_name, check_name, coalesce(sum(n), 0)::BIGINT AS rows_checked,
       if(check_name = 'unique', count(value) FILTER (n > 1), coalesce(sum(n) FILTER (value IS NULL), 0))::BIGINT
           AS failures,
       failures = 0 AS passed
FROM declared LEFT JOIN (SELECT *, count(*) AS n FROM cells GROUP BY ALL) USING (table_name, column_name)
GROUP BY table_name, column_name, check_name
