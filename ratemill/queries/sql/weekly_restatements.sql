WITH weeks AS (
    SELECT *, date_trunc('week', rate_date)::DATE AS first_week_day FROM rates WHERE rate_date < DATE '2025-06-02'
), reported AS (
    SELECT DISTINCT ON (process_name, base, quote, first_week_day) * FROM weeks
    WHERE updated_at < TIMESTAMPTZ '2025-06-02 00:00:00+00'
    ORDER BY rate_date DESC, updated_at DESC, rate DESC NULLS LAST
), latest AS (
    SELECT DISTINCT ON (process_name, base, quote, first_week_day) * FROM weeks
    ORDER BY rate_date DESC, updated_at DESC, rate DESC NULLS LAST
)
SELECT process_name, base, quote, first_week_day, r.rate_date AS reported_date, r.rate AS reported_close,
       l.rate_date AS closing_date, l.rate AS current_close,
       if(r.rate_date = l.rate_date, 'correction', 'late_day') AS cause
FROM reported r JOIN latest l USING (process_name, base, quote, first_week_day)
WHERE r.rate IS DISTINCT FROM l.rate
