-- The dated cells of the wide source, as versions of rates.
-- uses: unpivot_rates
SELECT * EXCLUDE (id) FROM unpivot_rates WHERE rate_date IS NOT NULL
