WITH undone AS (
    SELECT claim_id, count(*) AS n_undone FROM claims_raw
    WHERE claim_id IS NOT NULL AND updated_at >= TIMESTAMP '2024-08-06'
    GROUP BY claim_id
)
SELECT claim_id, CASE WHEN updated_at IS NULL THEN 'removed' ELSE 'restored' END AS outcome,
       n_undone, company_ein, service_date, amount, claim_type, updated_at
FROM undone
LEFT JOIN (FROM claims_raw WHERE updated_at < TIMESTAMP '2024-08-06') USING (claim_id)
QUALIFY row_number() OVER (
    PARTITION BY claim_id
    ORDER BY updated_at DESC, amount DESC NULLS LAST, service_date DESC NULLS LAST,
             company_ein DESC NULLS LAST, claim_type DESC NULLS LAST) = 1
