-- The days on which the set of an employer's running plans of one type changes.
-- uses: proper_plans
SELECT * FROM (SELECT company_ein, plan_type, start_date AS day FROM proper_plans
               UNION SELECT company_ein, plan_type, end_date + 1 FROM proper_plans)
WHERE company_ein IS NOT NULL AND plan_type IS NOT NULL AND day IS NOT NULL
