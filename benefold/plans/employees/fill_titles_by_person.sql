SELECT employee.row_pos, coalesce(employee.title, donor.title) AS title,
       CASE WHEN employee.title IS NULL THEN donor.row_pos END AS donor_pos
FROM employees_raw employee
ASOF LEFT JOIN (FROM employees_raw WHERE title IS NOT NULL) donor
    ON donor.company_ein = employee.company_ein AND donor.full_name = employee.full_name
   AND donor.row_pos < employee.row_pos
