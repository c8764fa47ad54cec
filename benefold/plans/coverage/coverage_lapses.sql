-- uses: stitched_coverage
SELECT company_ein, plan_type, end_date + 1 AS gap_start,
       lead(start_date) OVER (PARTITION BY company_ein, plan_type ORDER BY start_date) - 1
           AS gap_end,
       gap_end - gap_start + 1 AS uncovered_days
FROM stitched_coverage
QUALIFY uncovered_days >= 8
