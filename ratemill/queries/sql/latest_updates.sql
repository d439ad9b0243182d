-- The winning update of each key.
-- uses: keyed_updates
SELECT DISTINCT ON (process_name, base, quote, rate_date) *
FROM keyed_updates
ORDER BY updated_at DESC, rate DESC NULLS LAST
