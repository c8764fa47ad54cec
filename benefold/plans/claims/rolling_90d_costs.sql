-- uses: distinct_dated_claims
SELECT DISTINCT company_ein, service_date,
       coalesce(sum(amount) OVER same_day, 0)::DECIMAL(28, 2) AS day_cost,
       count(*) OVER last_90 AS claims_90d,
       coalesce(sum(amount) OVER last_90, 0)::DECIMAL(28, 2) AS cost_90d,
       max(amount) OVER last_90 AS largest_90d
FROM distinct_dated_claims
WINDOW same_day AS (PARTITION BY company_ein, service_date),
       last_90 AS (PARTITION BY company_ein ORDER BY service_date RANGE INTERVAL 89 DAYS PRECEDING)
