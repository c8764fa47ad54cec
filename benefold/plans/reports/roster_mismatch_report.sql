WITH counts AS (
    SELECT coalesce(company_ein, company_name) AS company_name,
           coalesce(max(expected), 0) AS expected,
           count(DISTINCT person_id) AS observed
    FROM employees_raw FULL JOIN expected_headcounts ON company_ein = company_name
    GROUP BY 1
)
SELECT *,
       sign(expected) * ((abs(observed - expected) * 20000 + abs(expected))
                         // nullif(2 * abs(expected), 0)) / 100 AS pct_diff,
       CASE WHEN expected = 0 THEN 'Unknown'
            WHEN 5 * abs(observed - expected) < expected THEN 'Low'
            WHEN 2 * abs(observed - expected) < expected THEN 'Medium'
            WHEN abs(observed - expected) <= expected THEN 'High'
            ELSE 'Critical' END AS severity
FROM counts
