-- Every text that is meant to be JSON.
SELECT additional_info AS text FROM requests
UNION SELECT body FROM api_responses
UNION SELECT data FROM raw_rates
