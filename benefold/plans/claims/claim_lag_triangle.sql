-- uses: original_versions
WITH filings AS (
    SELECT claim_type, service_day, amount, filed
    FROM original_versions
    JOIN (SELECT claim_id, min(updated_at) AS filed FROM claims_raw GROUP BY ALL) USING (claim_id)
    UNION ALL
    SELECT claim_type, service_day, amount, min(updated_at) FROM typed_claims
    WHERE claim_id IS NULL
    GROUP BY company_ein, claim_type, service_day, amount
), cells AS (
    SELECT claim_type, date_trunc('month', service_day)::DATE AS service_month,
           greatest(date_diff('month', service_day, filed), 0) AS lag_months,
           count(*) AS n_claims, coalesce(sum(amount), 0)::DECIMAL(28, 2) AS cost
    FROM filings
    WHERE service_day IS NOT NULL
    GROUP BY ALL
)
SELECT *, (sum(cost) OVER (cohort ORDER BY lag_months))::DECIMAL(28, 2) AS cost_so_far,
       cost_so_far::DOUBLE / nullif(sum(cost) OVER cohort, 0)::DOUBLE AS completion
FROM cells
WINDOW cohort AS (PARTITION BY claim_type, service_month)
