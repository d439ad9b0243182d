SELECT id, process_name, 'USD' AS base, upper(column_name[4:]) AS quote, date_val AS rate_date, rate, updated_at
FROM rates_wide UNPIVOT INCLUDE NULLS (rate FOR column_name IN (COLUMNS('^usd[a-z]{3}$')))
