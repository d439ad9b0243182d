-- uses: source_freshness
WITH grades AS (
    SELECT process_name, status FROM source_freshness WHERE table_name = 'rates_wide'
), days AS (
    SELECT DISTINCT process_name, date_val FROM rates_wide JOIN grades USING (process_name) WHERE status <> 'error'
), weeks AS (
    SELECT DISTINCT process_name, date_trunc('week', date_val)::DATE AS monday FROM days
), daily AS (
    SELECT process_name, count(*) AS n_days
    FROM days c JOIN days p USING (process_name) WHERE p.date_val = c.date_val - 1 GROUP BY ALL
), weekly AS (
    SELECT process_name, count(*) AS n_weeks, max(c.monday) AS latest_week
    FROM weeks c JOIN weeks p USING (process_name) WHERE p.monday = c.monday - 7 GROUP BY ALL
)
SELECT process_name, status AS freshness, 169 * coalesce(n_days, 0) AS daily_rows,
       169 * coalesce(n_weeks, 0) AS weekly_rows, latest_week, bool_or(status = 'error') OVER () AS run_failed
FROM grades LEFT JOIN daily USING (process_name) LEFT JOIN weekly USING (process_name)
