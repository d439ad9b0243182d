SELECT id, process_name, date_val, updated_at, id IS NULL AS null_id, date_val IS NULL AS null_date,
       count(id) OVER (PARTITION BY id) > 1 AS repeated_id,
       count(date_val) OVER (PARTITION BY process_name, date_val) > 1 AS repeated_date
FROM rates_wide
QUALIFY null_id OR null_date OR repeated_id OR repeated_date
