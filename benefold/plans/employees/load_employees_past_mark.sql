-- uses: stage_employees
SELECT row_pos, person_id AS employee_id, full_name, email, company_ein, start_date
FROM stage_employees
WHERE email_valid AND start_date > coalesce(
    (SELECT try_cast(last_ts[:10] AS DATE) FROM load_marks WHERE source = 'employees'),
    DATE '-infinity')
