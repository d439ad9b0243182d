-- The documents that rates are taken from.
SELECT * FROM raw_rates
