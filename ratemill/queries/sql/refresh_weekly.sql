-- uses: week_over_week, changed_since_watermark
SELECT *,
       CASE WHEN EXISTS (
           FROM changed_since_watermark v
           WHERE v.process_name = w.process_name AND v.base = w.base AND v.quote = w.quote
             AND v.rate_date BETWEEN w.prev_first_week_day AND w.curr_first_week_day + 6
       ) THEN TIMESTAMPTZ '2025-07-16 00:00:00+00' ELSE TIMESTAMPTZ '2025-07-01 00:00:00+00' END AS run_timestamp
FROM week_over_week w
