-- The versions at or after the high-water mark of a weekly table built on 1 July 2025.
WITH early_weeks AS (
    SELECT process_name, base, quote, date_trunc('week', rate_date)::DATE AS monday, max(updated_at) AS latest
    FROM rates
    WHERE updated_at < TIMESTAMPTZ '2025-07-01 00:00:00+00'
    GROUP BY ALL
)
SELECT * FROM rates
WHERE updated_at >= (
    SELECT coalesce(max(c.latest), TIMESTAMPTZ '1990-01-01 00:00:00+00')
    FROM early_weeks c JOIN early_weeks p USING (process_name, base, quote)
    WHERE p.monday = c.monday - 7
)
