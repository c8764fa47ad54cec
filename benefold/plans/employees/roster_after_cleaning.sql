-- uses: repaired_employees
WITH counts AS (
    SELECT company_name, coalesce(max(expected), 0) AS expected,
           count(DISTINCT person_id) AS observed_raw, count(DISTINCT employee_id) AS observed_clean
    FROM (SELECT company_ein AS company_name, person_id FROM employees_raw
          UNION ALL BY NAME SELECT company_ein AS company_name, employee_id FROM repaired_employees
          UNION ALL BY NAME SELECT * FROM expected_headcounts)
    WHERE company_name IS NOT NULL
    GROUP BY company_name
)
SELECT *,
       CASE WHEN expected = 0 THEN 'Unknown'
            WHEN 5 * abs(observed_clean - expected) < expected THEN 'Low'
            WHEN 2 * abs(observed_clean - expected) < expected THEN 'Medium'
            WHEN abs(observed_clean - expected) <= expected THEN 'High'
            ELSE 'Critical' END AS severity
FROM counts
