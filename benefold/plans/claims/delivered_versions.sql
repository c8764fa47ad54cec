-- The best version of each claim within the next delivery.
SELECT * FROM claim_updates
WHERE claim_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY claim_id
    ORDER BY updated_at DESC, amount DESC NULLS LAST, service_date DESC NULLS LAST,
             company_ein DESC NULLS LAST, claim_type DESC NULLS LAST) = 1
