SELECT process_name, p.date_val AS prev_date, c.date_val, p.usdmxn AS prev_usdmxn, c.usdmxn,
       round(((c.usdmxn - p.usdmxn) / nullif(p.usdmxn, 0) * 100)::VARCHAR::DECIMAL(38, 18), 2)::DOUBLE AS prc_change
FROM rates_wide c JOIN rates_wide p USING (process_name)
WHERE p.date_val + 1 = c.date_val
