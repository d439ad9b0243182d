WITH moments AS (
    SELECT process_name, base, quote, rate_date, updated_at, max(rate) AS rate FROM rates GROUP BY ALL
), changes AS (
    SELECT * FROM moments
    WINDOW w AS (PARTITION BY process_name, base, quote, rate_date ORDER BY updated_at)
    QUALIFY row_number() OVER w = 1 OR lag(rate) OVER w IS DISTINCT FROM rate
)
SELECT process_name, base, quote, rate_date, row_number() OVER w AS revision, rate,
       updated_at AS valid_from, lead(updated_at) OVER w AS valid_to
FROM changes
WINDOW w AS (PARTITION BY process_name, base, quote, rate_date ORDER BY updated_at)
