-- Every version of every rate.
SELECT * FROM rates
