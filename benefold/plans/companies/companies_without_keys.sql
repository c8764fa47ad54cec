WITH companies AS (
    SELECT company_ein FROM company_lookup UNION SELECT company_ein FROM employees_raw
    UNION SELECT company_ein FROM plans_raw UNION SELECT company_ein FROM claims_raw
), domains AS (
    SELECT company_ein, domain, 1 AS preference, response.industry, response.revenue,
           response.headcount
    FROM company_lookup JOIN enrichment_cache USING (domain)
    UNION ALL
    SELECT company_ein, domain, 2, template.industry, template.revenue, template.headcount
    FROM (SELECT *, (SELECT sample_response FROM enrichment_template) AS template
          FROM company_lookup)
    ANTI JOIN enrichment_cache USING (domain)
)
SELECT company_ein, count(domain) OVER (PARTITION BY company_ein) AS n_domains,
       domain AS main_domain, industry, revenue, headcount
FROM companies LEFT JOIN domains USING (company_ein)
WHERE company_ein <> ''
QUALIFY row_number() OVER (PARTITION BY company_ein ORDER BY preference, domain) = 1
