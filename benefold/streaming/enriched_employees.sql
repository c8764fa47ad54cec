-- uses: repaired_employees
SELECT row_pos, employee_id, title, email, domain, company_ein, start_date, industry
FROM repaired_employees
