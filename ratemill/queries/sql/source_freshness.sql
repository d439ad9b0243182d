WITH latest AS (
    SELECT 'rates' AS table_name, process_name, max(updated_at) AS latest_update, 7 AS warn_days, 30 AS error_days
    FROM rates FULL JOIN feeds USING (process_name) GROUP BY process_name
    UNION ALL
    SELECT 'rates_wide', process_name, max(updated_at), 3, 7 FROM rates_wide GROUP BY process_name
)
SELECT table_name, process_name, latest_update,
       floor((epoch_us(TIMESTAMP '2025-07-16') - epoch_us(latest_update)) / 1e6)::BIGINT AS age_seconds,
       CASE WHEN age_seconds <= warn_days * 86400 THEN 'pass' WHEN age_seconds <= error_days * 86400 THEN 'warn'
            ELSE 'error' END AS status
FROM latest
