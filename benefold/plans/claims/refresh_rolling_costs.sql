-- uses: original_versions, corrected_versions
WITH rolling AS (
    SELECT is_new, company_ein, service_day,
           coalesce(sum(amount) OVER last_90, 0)::DECIMAL(28, 2) AS cost
    FROM (SELECT *, false AS is_new FROM original_versions
          UNION ALL SELECT *, true FROM corrected_versions)
    WHERE service_day IS NOT NULL
    WINDOW last_90 AS (PARTITION BY is_new, company_ein
                       ORDER BY service_day RANGE INTERVAL 89 DAYS PRECEDING)
)
SELECT company_ein, service_day AS service_date,
       max(cost) FILTER (NOT is_new) AS old_cost, max(cost) FILTER (is_new) AS new_cost
FROM rolling
GROUP BY company_ein, service_day
HAVING old_cost IS DISTINCT FROM new_cost
