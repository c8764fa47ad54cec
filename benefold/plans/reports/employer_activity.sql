-- uses: typed_plans, typed_claims
SELECT company_ein,
       count(DISTINCT person_id) AS n_people,
       count(is_plan) AS n_plans,
       count(is_claim) AS n_claims,
       coalesce(sum(amount), 0)::DECIMAL(28, 2) AS claim_cost,
       min(start_day) AS first_plan_start,
       max(service_day) AS last_service_date
FROM (SELECT company_ein, person_id FROM employees_raw
      UNION ALL BY NAME SELECT company_ein, start_day, true AS is_plan FROM typed_plans
      UNION ALL BY NAME SELECT company_ein, service_day, amount, true AS is_claim FROM typed_claims)
GROUP BY company_ein
