-- uses: distinct_dated_claims, proper_plans
WITH attributed AS (
    SELECT service_date, amount, count(start_date) > 0 AS covered,
           first(carrier_name ORDER BY start_date DESC, carrier_name NULLS LAST) AS carrier_name
    FROM distinct_dated_claims claim
    LEFT JOIN proper_plans term
           ON term.company_ein = claim.company_ein AND plan_type = claim_type
          AND service_date BETWEEN start_date AND coalesce(end_date, service_date)
    GROUP BY claim_id, claim.company_ein, service_date, amount, claim_type
)
SELECT covered, carrier_name, date_trunc('month', service_date)::DATE AS service_month,
       count(*) AS n_claims, coalesce(sum(amount), 0)::DECIMAL(28, 2) AS cost
FROM attributed
GROUP BY ALL
