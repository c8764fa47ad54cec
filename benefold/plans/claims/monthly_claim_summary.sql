-- uses: stage_claims
SELECT date_trunc('month', service_date)::DATE AS service_month, company_ein, count(*) AS n_claims,
       coalesce(sum(amount), 0)::DECIMAL(28, 2) AS total_amount,
       min(service_date) AS first_day, max(service_date) AS last_day
FROM stage_claims
GROUP BY ALL
