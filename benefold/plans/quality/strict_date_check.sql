-- uses: typed_employees, typed_plans, typed_claims
WITH dates (n, text, day) AS (
    SELECT 1, start_date, start_day FROM typed_employees
    UNION ALL SELECT 2, start_date, start_day FROM typed_plans
    UNION ALL SELECT 3, end_date, end_day FROM typed_plans
    UNION ALL SELECT 4, service_date, service_day FROM typed_claims
)
SELECT feed, column_name, count(day) AS n_valid,
       count(dates.n) FILTER (coalesce(text, '') = '') AS n_missing,
       count(dates.n) - n_valid - n_missing AS n_malformed,
       min(text) FILTER (day IS NULL AND text <> '') AS least_malformed,
       n_malformed = 0 AS passes
FROM (VALUES (1, 'employees', 'start_date'), (2, 'plans', 'start_date'), (3, 'plans', 'end_date'),
             (4, 'claims', 'service_date')) AS checked (n, feed, column_name)
LEFT JOIN dates ON dates.n = checked.n
GROUP BY feed, column_name
