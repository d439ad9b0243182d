-- uses: range_day_outcomes
SELECT request_id, if(bool_and(outcome IN ('stored', 'fetched')), 'Completed', 'Failed') AS status,
       count(*) FILTER (outcome = 'stored') AS n_stored, count(*) FILTER (outcome = 'fetched') AS n_fetched,
       count(*) FILTER (outcome NOT IN ('stored', 'fetched')) AS n_failed
FROM range_requests r LEFT JOIN range_day_outcomes USING (request_id)
WHERE r.status IN ('Requested', 'Failed')
GROUP BY request_id
