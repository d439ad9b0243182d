-- The stored versions together with the updates.
-- uses: keyed_updates
SELECT * FROM rates UNION ALL SELECT * FROM keyed_updates
