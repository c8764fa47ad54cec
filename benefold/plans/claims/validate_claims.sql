-- uses: typed_claims
SELECT claim_id AS row_id, field, error_reason, action
FROM typed_claims,
     LATERAL (VALUES
         ('claim_id', 'missing', 'reject', claim_id IS NULL),
         ('company_ein', 'missing', 'reject',
          regexp_full_match(coalesce(company_ein, ''), '[\t-\r\x85\p{Z}]*')),
         ('service_date', 'missing', 'reject', service_day IS NULL),
         ('amount', 'missing', 'reject', amount IS NULL),
         ('amount', 'not_positive', 'warn', amount <= 0),
         ('service_date', 'future', 'warn', service_day > updated_at::DATE)
     ) AS rules (field, error_reason, action, broken)
WHERE broken
