-- uses: peso_weekly_stats as weekly_stats, week_over_week
SELECT * EXCLUDE (base, quote), TIMESTAMPTZ '2025-07-16 00:00:00+00' AS run_timestamp FROM week_over_week
