-- uses: daily_changes
SELECT process_name, base, a.quote AS quote_a, b.quote AS quote_b, count(*) AS n_days,
       CASE WHEN min(a.change_pct) < max(a.change_pct) AND min(b.change_pct) < max(b.change_pct)
            THEN corr(a.change_pct, b.change_pct) END AS correlation
FROM daily_changes a JOIN daily_changes b USING (process_name, base, rate_date)
WHERE a.quote < b.quote
GROUP BY ALL
HAVING n_days >= 20
