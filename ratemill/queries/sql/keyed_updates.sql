-- The updates that have a whole key.
SELECT * FROM rate_updates WHERE base IS NOT NULL AND quote IS NOT NULL AND rate_date IS NOT NULL
