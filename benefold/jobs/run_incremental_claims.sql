-- uses: typed_claims, typed_claim_updates
WITH delivered AS (
    SELECT *, coalesce(claim_id IS NOT NULL AND service_day IS NOT NULL AND amount IS NOT NULL
                       AND regexp_matches(company_ein, '[^\t-\r\x85\p{Z}]'), false) AS ok
    FROM (SELECT 1::BIGINT AS delivery, * FROM typed_claims
          UNION ALL SELECT 2, * FROM typed_claim_updates)
), best AS (
    SELECT * FROM delivered WHERE ok
    QUALIFY row_number() OVER (
        PARTITION BY delivery, claim_id
        ORDER BY updated_at DESC, amount DESC, service_date DESC, company_ein DESC,
                 claim_type DESC NULLS LAST) = 1
), applied AS (
    SELECT * FROM best
    QUALIFY coalesce(updated_at > lag(updated_at) OVER (PARTITION BY claim_id ORDER BY delivery), true)
), lives AS (
    SELECT *, lead(delivery) OVER (PARTITION BY claim_id ORDER BY delivery) AS replaced_in FROM applied
), held AS (
    SELECT step, company_ein, amount,
           service_day > max(service_day) OVER (PARTITION BY step, company_ein) - 90 AS recent
    FROM lives JOIN range(1, 3) steps(step) ON step >= delivery AND step < coalesce(replaced_in, 3)
), entries AS (
    SELECT delivery, company_ein, (NOT ok)::INT AS rejected, ok::INT AS accepted FROM delivered
    UNION ALL BY NAME SELECT delivery, company_ein, amount AS added FROM applied
    UNION ALL BY NAME
    SELECT 2 AS delivery, company_ein, CASE WHEN replaced_in = 2 THEN amount END AS removed
    FROM lives WHERE lives.delivery = 1
    UNION ALL BY NAME SELECT step AS delivery, company_ein, amount AS closing, recent FROM held
)
SELECT delivery, company_ein,
       coalesce(sum(rejected), 0)::BIGINT AS n_rejected,
       (coalesce(sum(accepted), 0) - count(added))::BIGINT AS n_ignored,
       count(added) AS n_applied,
       coalesce(sum(added), 0)::DECIMAL(28, 2) AS cost_added,
       coalesce(sum(removed), 0)::DECIMAL(28, 2) AS cost_removed,
       coalesce(sum(closing), 0)::DECIMAL(28, 2) AS closing_cost,
       coalesce(sum(closing) FILTER (recent), 0)::DECIMAL(28, 2) AS cost_90d
FROM entries
GROUP BY ALL
