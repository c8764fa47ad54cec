-- The EIN and the stamp of every row of the three feeds.
SELECT 'employees' AS feed, company_ein, updated_at FROM employees_raw
UNION ALL SELECT 'plans', company_ein, updated_at FROM plans_raw
UNION ALL SELECT 'claims', company_ein, updated_at FROM claims_raw
