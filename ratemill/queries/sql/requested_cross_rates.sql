-- uses: range_days, rates_in_force
WITH legs AS (SELECT * FROM rates_in_force SEMI JOIN feeds USING (process_name, base) WHERE rate > 0)
SELECT request_id, d.rate_date, if(d.base = f.base, 1, b.rate) AS base_leg,
       if(d.quote = f.base, 1, t.rate) AS target_leg, target_leg / base_leg AS rate
FROM range_days d JOIN feeds f USING (process_name)
LEFT JOIN legs b ON b.process_name = d.process_name AND b.rate_date = d.rate_date AND b.quote = d.base
LEFT JOIN legs t ON t.process_name = d.process_name AND t.rate_date = d.rate_date AND t.quote = d.quote
