-- Ten hexadecimal digits of the SHA-1 make eight digits of base 32.
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha1(coalesce(html, '')) AS digest,
           max(page_id) OVER (PARTITION BY coalesce(html, '')) AS response_id
    FROM pages
), digits AS (
    SELECT *, (('0x' || substr(digest, place // 8 * 10 + 1, 10))::BIGINT >> (35 - place % 8 * 5)) & 31 AS digit
    FROM payloads, range(32) places(place)
)
SELECT page_id, payload_bytes,
       string_agg(substr('ABCDEFGHIJKLMNOPQRSTUVWXYZ234567', digit + 1, 1), '' ORDER BY place) AS payload_digest,
       if(page_id = response_id, 'response', 'revisit') AS record_type, nullif(response_id, page_id) AS refers_to
FROM digits
GROUP BY page_id, payload_bytes, response_id
