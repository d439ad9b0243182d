-- uses: rates_in_force, latest_updates
SELECT process_name, base, quote, rate_date,
       if(u.updated_at IS NULL, r.rate, u.rate) AS rate, coalesce(u.updated_at, r.updated_at) AS updated_at,
       CASE WHEN u.updated_at IS NULL THEN 'kept' WHEN r.updated_at IS NULL THEN 'inserted' ELSE 'updated' END AS action
FROM rates_in_force r FULL JOIN latest_updates u USING (process_name, base, quote, rate_date)
