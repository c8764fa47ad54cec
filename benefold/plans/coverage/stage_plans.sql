-- uses: typed_plans
SELECT DISTINCT company_ein, plan_type, carrier_name, start_day AS start_date, end_day AS end_date
FROM typed_plans
