-- uses: typed_employees
SELECT company_ein, person_id, min(start_day) AS first_start
FROM typed_employees
WHERE company_ein IS NOT NULL AND person_id IS NOT NULL AND start_day IS NOT NULL
GROUP BY ALL
