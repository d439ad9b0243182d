-- The winning version of each series and date.
-- uses: rate_versions
SELECT DISTINCT ON (process_name, base, quote, rate_date) *
FROM rate_versions
ORDER BY updated_at DESC NULLS LAST, rate DESC NULLS LAST
