-- uses: latest_updates
SELECT * FROM latest_updates ANTI JOIN rates USING (process_name, base, quote, rate_date)
