-- uses: typed_employees
SELECT min(row_pos) AS row_pos, person_id, full_name, title, email, company_ein,
       start_day AS start_date, notes, email_valid, domain, count(*) AS copies
FROM typed_employees
GROUP BY person_id, full_name, title, email, company_ein, start_day, notes, email_valid, domain
