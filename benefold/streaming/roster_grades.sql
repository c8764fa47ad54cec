-- uses: roster_mismatch_report
SELECT * EXCLUDE (pct_diff) FROM roster_mismatch_report
