-- uses: typed_plans
SELECT company_ein, plan_type, carrier_name, start_date, end_date, error_reason
FROM (SELECT DISTINCT * EXCLUDE (updated_at) FROM typed_plans),
     LATERAL (VALUES
         ('missing_ein', regexp_full_match(coalesce(company_ein, ''), '[\t-\r\x85\p{Z}]*')),
         ('missing_type', regexp_full_match(coalesce(plan_type, ''), '[\t-\r\x85\p{Z}]*')),
         ('missing_carrier', regexp_full_match(coalesce(carrier_name, ''), '[\t-\r\x85\p{Z}]*')),
         ('bad_start', start_day IS NULL),
         ('bad_end', end_date IS NOT NULL AND end_day IS NULL),
         ('inverted', end_day < start_day)
     ) AS rules (error_reason, broken)
WHERE broken
