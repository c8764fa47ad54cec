-- uses: typed_claims
SELECT company_ein, service_day AS service_date, count(*) AS n_claims,
       coalesce(sum(amount), 0)::DECIMAL(28, 2) AS day_cost,
       count(*) FILTER (updated_at::DATE - service_day > 30) AS n_late
FROM typed_claims
WHERE service_day IS NOT NULL
GROUP BY company_ein, service_day
