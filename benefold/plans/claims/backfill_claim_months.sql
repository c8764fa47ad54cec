-- uses: original_versions, corrected_versions
SELECT company_ein, service_day AS service_date, count(*) AS n_claims,
       coalesce(sum(amount), 0)::DECIMAL(28, 2) AS day_cost
FROM (FROM original_versions WHERE service_day NOT BETWEEN '2024-07-01' AND '2024-09-30'
      UNION ALL
      FROM corrected_versions WHERE service_day BETWEEN '2024-07-01' AND '2024-09-30')
GROUP BY company_ein, service_day
