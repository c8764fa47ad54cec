-- uses: distinct_dated_claims
WITH industries AS (
    SELECT company_ein, first(response.industry ORDER BY domain) AS known_industry
    FROM company_lookup JOIN enrichment_cache USING (domain)
    WHERE response.industry IS NOT NULL
    GROUP BY company_ein
), yearly AS (
    SELECT company_ein, year(service_date) AS service_year, expected,
           coalesce(known_industry, 'Unknown') AS industry,
           coalesce(sum(amount), 0)::DECIMAL(28, 2) AS cost
    FROM distinct_dated_claims
    JOIN expected_headcounts ON company_name = company_ein AND expected > 0
    LEFT JOIN industries USING (company_ein)
    GROUP BY ALL
)
SELECT company_ein, service_year, industry, cost, cost::DOUBLE / expected AS cost_per_head,
       (sum(cost) OVER peers)::DOUBLE / sum(expected) OVER peers AS industry_cost_per_head
FROM yearly
WINDOW peers AS (PARTITION BY industry, service_year)
