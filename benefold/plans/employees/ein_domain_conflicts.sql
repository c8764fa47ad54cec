-- uses: typed_employees
SELECT employee.company_ein, domain, lookup.company_ein AS lookup_ein, count(*) AS n_rows,
       count(DISTINCT person_id) AS n_people
FROM typed_employees employee JOIN company_lookup lookup USING (domain)
WHERE email_valid AND employee.company_ein <> '' AND employee.company_ein <> lookup.company_ein
GROUP BY ALL
