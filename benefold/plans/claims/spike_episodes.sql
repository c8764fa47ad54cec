-- uses: distinct_dated_claims
WITH sums AS (
    SELECT DISTINCT company_ein, service_date,
           coalesce(sum(amount) OVER (days RANGE BETWEEN 179 PRECEDING AND 90 PRECEDING), 0) AS p,
           coalesce(sum(amount) OVER (days RANGE 89 PRECEDING), 0) AS c,
           dense_rank() OVER days AS day_no
    FROM distinct_dated_claims
    WINDOW days AS (PARTITION BY company_ein ORDER BY service_date - DATE '1970-01-01')
), alerts AS (
    SELECT *, day_no - row_number() OVER (PARTITION BY company_ein ORDER BY day_no) AS run
    FROM sums
    WHERE p > 0 AND c > 3 * p
)
SELECT company_ein, min(service_date) AS first_day, max(service_date) AS last_day,
       count(*) AS n_alerts, first(service_date ORDER BY c DESC, service_date) AS peak_day,
       max(c)::DECIMAL(28, 2) AS peak_cost
FROM alerts
GROUP BY company_ein, run
