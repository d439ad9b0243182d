WITH known AS (
    SELECT DISTINCT epoch_us(updated_at) AS since,
           max({'rate_date': rate_date, 'updated_at': updated_at, 'rate': rate}) OVER (ORDER BY updated_at) AS best
    FROM rates
    WHERE process_name = 'usd_history' AND base = 'USD' AND quote = 'MXN' AND rate > 0
)
SELECT event_id, value AS value_usd, best.rate_date, best.updated_at, best.rate, value * best.rate AS value_mxn
FROM events ASOF LEFT JOIN known ON epoch_us(ts) >= since
