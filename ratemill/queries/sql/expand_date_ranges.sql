-- uses: range_days
SELECT request_id, process_name, base AS base_currency, quote AS target_currency, rate_date
FROM range_days
WHERE is_pending
