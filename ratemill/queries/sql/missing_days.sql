-- The days that each configured pair wants and lacks.
WITH pairs AS (SELECT DISTINCT process_name, base, unnest(quotes) AS quote, history_start FROM feeds),
wanted AS (
    SELECT process_name, base, quote,
           history_start + unnest(range(DATE '2025-07-16' - history_start))::INT AS rate_date
    FROM pairs
    WHERE quote IS NOT NULL
)
SELECT * FROM wanted ANTI JOIN rates USING (process_name, base, quote, rate_date)
