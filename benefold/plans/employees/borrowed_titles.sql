-- uses: stage_employees
SELECT employee.row_pos, donor.row_pos AS donor_pos, donor.title,
       coalesce(employee.person_id = donor.person_id, false) AS same_person,
       coalesce(employee.company_ein = donor.company_ein, false) AS same_company
FROM (FROM stage_employees WHERE email_valid AND title IS NULL) employee
ASOF LEFT JOIN (FROM stage_employees WHERE email_valid AND title IS NOT NULL) donor
    ON donor.row_pos < employee.row_pos
