-- uses: date_outcomes
WITH outcomes AS (SELECT request_id, bool_and(is_valid AND NOT failed) AS done FROM date_outcomes GROUP BY ALL)
SELECT r.* REPLACE (
    CASE done WHEN true THEN 'Completed' WHEN false THEN 'Failed' ELSE status END AS status,
    if(done, TIMESTAMPTZ '2025-07-16 00:00:00+00', ts_completed) AS ts_completed
)
FROM requests r LEFT JOIN outcomes USING (request_id)
