-- uses: rates_in_force
SELECT w.*, count(*) AS n_versions
FROM rates_in_force w JOIN rates USING (process_name, base, quote, rate_date)
GROUP BY ALL
