-- What a run makes of each day of each usable pending range request.
-- uses: range_days, rates_in_force, first_quotes
SELECT request_id, rate_date,
       CASE WHEN updated_at IS NOT NULL THEN 'stored' WHEN q.rate IS NOT NULL THEN 'fetched'
            WHEN reason IS NULL THEN 'no_reply' WHEN reason <> 'ok' THEN 'bad_reply' ELSE 'no_quote' END AS outcome
FROM (SELECT *, base || quote AS pair_key, rate_date AS extract_date, 1 AS turn FROM range_days WHERE is_pending)
LEFT JOIN rates_in_force USING (process_name, base, quote, rate_date)
LEFT JOIN first_quotes q USING (process_name, rate_date, pair_key)
LEFT JOIN classified_replies USING (process_name, extract_date, turn)
