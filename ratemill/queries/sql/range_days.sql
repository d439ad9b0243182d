-- Every day of every usable range request.
SELECT request_id, process_name, base_currency AS base, target_currency AS quote, start_date,
       status IN ('Requested', 'Failed') AS is_pending,
       start_date + unnest(range(end_date - start_date + 1))::INT AS rate_date
FROM range_requests
WHERE process_name || base_currency || target_currency IS NOT NULL AND start_date <= end_date
