-- uses: stage_claims
SELECT *, coalesce(company_ein IN (SELECT company_ein FROM company_lookup), false) AS known_company
FROM stage_claims
