-- uses: original_versions, delivered_versions
WITH changes AS (
    SELECT delivered.*, CASE WHEN original.claim_id IS NULL THEN 'inserted' ELSE 'updated' END
    FROM delivered_versions delivered LEFT JOIN original_versions original USING (claim_id)
    WHERE original.claim_id IS NULL OR delivered.updated_at > original.updated_at
)
SELECT * EXCLUDE (service_day), 'kept' AS outcome
FROM original_versions ANTI JOIN changes USING (claim_id)
UNION ALL
SELECT * FROM changes
