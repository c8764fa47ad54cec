-- uses: typed_claims
WITH sums AS (
    SELECT DISTINCT company_ein, service_day,
           sum(amount) OVER (days RANGE BETWEEN 179 PRECEDING AND 90 PRECEDING) AS p,
           sum(amount) OVER (days RANGE BETWEEN 89 PRECEDING AND CURRENT ROW) AS c
    FROM typed_claims
    WHERE service_day IS NOT NULL
    WINDOW days AS (PARTITION BY company_ein ORDER BY service_day - DATE '1970-01-01')
)
SELECT company_ein AS company_name,
       service_day - 89 AS window_start,
       service_day AS window_end,
       coalesce(p, 0)::DOUBLE AS prev_90d_cost,
       c::DOUBLE AS current_90d_cost,
       CASE WHEN p = 0 THEN 999 ELSE ((c - p) * 100)::DOUBLE / p::DOUBLE END AS pct_change
FROM sums
WHERE (p > 0 AND c > 3 * p) OR (c > 0 AND coalesce(p, 0) = 0)
