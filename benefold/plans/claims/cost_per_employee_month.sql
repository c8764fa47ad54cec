-- uses: distinct_dated_claims, first_starts
WITH monthly AS (
    SELECT company_ein, date_trunc('month', service_date)::DATE AS service_month,
           coalesce(sum(amount), 0)::DECIMAL(28, 2) AS cost
    FROM distinct_dated_claims
    WHERE company_ein IS NOT NULL
    GROUP BY ALL
)
SELECT monthly.*, count(person_id) AS n_active,
       cost::DOUBLE / nullif(n_active, 0) AS cost_per_employee
FROM monthly
LEFT JOIN first_starts person
       ON person.company_ein = monthly.company_ein AND first_start <= last_day(service_month)
GROUP BY monthly.company_ein, service_month, cost
