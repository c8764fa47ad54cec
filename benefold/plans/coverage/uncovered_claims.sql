-- uses: distinct_dated_claims, proper_plans
SELECT claim.*,
       CASE WHEN count(start_date) = 0 THEN 'no_plan'
            WHEN min(start_date) > service_date THEN 'before_first'
            WHEN bool_and(coalesce(end_date < service_date, false)) THEN 'after_last'
            ELSE 'in_gap' END AS reason,
       max(end_date) FILTER (end_date < service_date) AS last_covered_day
FROM distinct_dated_claims claim
LEFT JOIN proper_plans term ON term.company_ein = claim.company_ein AND plan_type = claim_type
GROUP BY claim_id, claim.company_ein, service_date, amount, claim_type
HAVING count(*) FILTER (service_date BETWEEN start_date AND coalesce(end_date, service_date)) = 0
