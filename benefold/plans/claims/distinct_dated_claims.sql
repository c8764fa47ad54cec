-- uses: stage_claims
SELECT * FROM stage_claims WHERE service_date IS NOT NULL
