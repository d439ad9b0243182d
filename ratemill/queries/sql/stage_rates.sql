SELECT id, process_name, date_val, COLUMNS('^usd[a-z]{3}$'), updated_at FROM rates_wide
