-- uses: coverage_lapses, distinct_dated_claims
SELECT gap.company_ein, plan_type, gap_start, gap_end, count(service_date) AS n_claims,
       coalesce(sum(amount), 0)::DECIMAL(28, 2) AS exposure
FROM coverage_lapses gap
LEFT JOIN distinct_dated_claims claim
       ON claim.company_ein = gap.company_ein AND claim_type = plan_type
      AND service_date BETWEEN gap_start AND gap_end
WHERE gap.company_ein IS NOT NULL AND plan_type IS NOT NULL
GROUP BY ALL
