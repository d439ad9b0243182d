WITH aged AS (SELECT *, updated_at < TIMESTAMPTZ '2025-07-02 00:00:00+00' AS is_old FROM rates)
SELECT * EXCLUDE (is_old), if(is_old AND row_number() OVER newest_first > 1, 'archive', 'rates') AS stored_in
FROM aged
WINDOW newest_first AS (
    PARTITION BY process_name, base, quote, rate_date, is_old ORDER BY updated_at DESC, rate DESC NULLS LAST
)
