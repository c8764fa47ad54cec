-- uses: typed_employees
WITH requested AS (SELECT DISTINCT domain FROM typed_employees WHERE email_valid)
SELECT domain, if(domain IN (FROM requested), 'hit', 'unused') AS outcome, response.industry,
       response.revenue, response.headcount, response.domain AS response_domain
FROM enrichment_cache
UNION ALL
SELECT domain, 'fetched', template.industry, template.revenue, template.headcount, domain
FROM (SELECT *, (SELECT sample_response FROM enrichment_template) AS template FROM requested)
ANTI JOIN enrichment_cache USING (domain)
