-- uses: typed_claims
SELECT DISTINCT claim_id, company_ein, service_day AS service_date, amount, claim_type
FROM typed_claims
