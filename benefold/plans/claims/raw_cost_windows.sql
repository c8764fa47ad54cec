-- Each claim day's 90-day cost c and that of the day before, p, with repeats counted.
-- uses: typed_claims
SELECT DISTINCT company_ein, service_day AS window_end,
       coalesce(sum(amount) OVER (days RANGE BETWEEN 90 PRECEDING AND 1 PRECEDING), 0) AS p,
       coalesce(sum(amount) OVER (days RANGE 89 PRECEDING), 0) AS c,
       p >= 0 AND c > 3 * p AS spikes
FROM typed_claims
WHERE service_day IS NOT NULL
WINDOW days AS (PARTITION BY company_ein ORDER BY service_day - DATE '1970-01-01')
