-- The peso's weekly table as built on 1 July 2025 and refreshed on 16 July.
-- uses: weekly_comparison_usdmxn
WITH early_weeks AS (
    SELECT process_name, date_trunc('week', date_val)::DATE AS monday, max(updated_at) AS latest
    FROM rates_wide
    WHERE updated_at IS NULL OR updated_at < TIMESTAMPTZ '2025-07-01 00:00:00+00'
    GROUP BY ALL
), changes AS (
    SELECT process_name, date_val FROM rates_wide
    WHERE updated_at IS NULL OR updated_at >= (
        SELECT coalesce(max(c.latest), TIMESTAMPTZ '1990-01-01 00:00:00+00')
        FROM early_weeks c JOIN early_weeks p USING (process_name)
        WHERE p.monday = c.monday - 7
    )
)
SELECT * REPLACE (
    CASE WHEN EXISTS (
        FROM changes c
        WHERE c.process_name = w.process_name AND c.date_val BETWEEN w.prev_first_week_day AND w.curr_first_week_day + 6
    ) THEN run_timestamp ELSE TIMESTAMPTZ '2025-07-01 00:00:00+00' END AS run_timestamp
)
FROM weekly_comparison_usdmxn w
