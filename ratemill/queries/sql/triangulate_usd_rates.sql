-- uses: rates_in_force
WITH RECURSIVE chosen AS (
    SELECT DISTINCT ON (provider, rate_date, least(r.base, quote), greatest(r.base, quote)) provider, r.*
    FROM rates_in_force r JOIN feeds USING (process_name)
    WHERE rate > 0
    ORDER BY process_name, r.base
), links AS (
    SELECT provider, rate_date, base AS source, quote AS target, rate FROM chosen
    UNION ALL SELECT provider, rate_date, quote, base, 1 / rate FROM chosen
), reached(provider, rate_date, currency, hops, route, usd_rate) USING KEY (provider, rate_date, currency) AS (
    SELECT DISTINCT provider, rate_date, 'USD', 0, 'USD', 1::DOUBLE FROM links
    UNION ALL
    SELECT l.provider, l.rate_date, target, min(hops) + 1, min(route || '>' || target),
           arg_min(usd_rate * rate, route || '>' || target)
    FROM reached f JOIN links l ON l.provider = f.provider AND l.rate_date = f.rate_date AND source = currency
    WHERE NOT EXISTS (
        FROM recurring.reached s WHERE s.provider = l.provider AND s.rate_date = l.rate_date AND s.currency = target
    )
    GROUP BY ALL
)
SELECT * FROM reached WHERE hops > 0
