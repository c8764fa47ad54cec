-- uses: distinct_dated_claims
WITH samples AS (
    SELECT claim_type, amount, age,
           (date_trunc('month', service_date) + to_months(age))::DATE AS service_month
    FROM distinct_dated_claims, unnest([0, 1]) AS ages (age)
    WHERE amount IS NOT NULL
), shares AS (
    SELECT claim_type, service_month,
           count(*) FILTER (age = 0) OVER pair AS n_current,
           count(*) FILTER (age = 1) OVER pair AS n_previous,
           count(*) FILTER (age = 0) OVER (pair ORDER BY amount) / n_current
               - count(*) FILTER (age = 1) OVER (pair ORDER BY amount) / n_previous AS difference
    FROM samples
    WINDOW pair AS (PARTITION BY claim_type, service_month)
)
SELECT claim_type, service_month, n_current, n_previous, max(abs(difference)) AS distance,
       distance > 1.63 * sqrt((n_current + n_previous) / (n_current * n_previous)) AS drifted
FROM shares
WHERE n_current > 0 AND n_previous > 0
GROUP BY claim_type, service_month, n_current, n_previous
