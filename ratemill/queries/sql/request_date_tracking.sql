-- uses: range_day_outcomes
SELECT request_id, rate_date, if(outcome IN ('stored', 'fetched'), 'success', 'failure') AS status,
       if(status = 'failure', outcome, NULL) AS error_message
FROM range_day_outcomes
UNION ALL
SELECT * FROM date_tracking ANTI JOIN range_day_outcomes USING (request_id, rate_date)
