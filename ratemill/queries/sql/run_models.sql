-- uses: wide_versions as rate_versions, weekly_report
SELECT * FROM weekly_report
