-- uses: classified_replies, quote_entries
WITH landed AS (
    SELECT process_name, extract_date, arg_max(body, response_id) AS payload
    FROM classified_replies
    WHERE reason = 'ok'
    GROUP BY ALL
)
SELECT landed.*, count(pair_key) AS n_quotes, max(number) AS max_quote
FROM landed LEFT JOIN quote_entries ON payload = text
GROUP BY ALL
