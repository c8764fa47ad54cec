-- uses: coverage_lapses, proper_plans
SELECT gap.*,
       max(carrier_name) FILTER (end_date = gap_start - 1) AS previous_carrier,
       first(carrier_name ORDER BY end_date NULLS LAST, carrier_name NULLS LAST)
           FILTER (start_date = gap_end + 1) AS next_carrier
FROM coverage_lapses gap
JOIN proper_plans term ON term.company_ein IS NOT DISTINCT FROM gap.company_ein
                      AND term.plan_type IS NOT DISTINCT FROM gap.plan_type
GROUP BY ALL
