WITH ranked AS (
    SELECT *, row_number() OVER (same_type ORDER BY amount) AS place, count(*) OVER same_type AS n
    FROM (SELECT DISTINCT * EXCLUDE (updated_at) FROM claims_raw WHERE amount > 0)
    WINDOW same_type AS (PARTITION BY claim_type)
)
SELECT * EXCLUDE (place, n),
       max(CASE WHEN place = (n + 3) // 4 THEN amount END) OVER (PARTITION BY claim_type) AS q1,
       max(CASE WHEN place = (3 * n + 3) // 4 THEN amount END) OVER (PARTITION BY claim_type) AS q3,
       (q3 + 3 * (q3 - q1)::DECIMAL(28, 2))::DECIMAL(28, 2) AS fence
FROM ranked
QUALIFY amount > fence
