-- The accepted records with their titles and EINs filled in and their company details.
-- uses: stage_employees
SELECT row_pos, person_id AS employee_id, full_name,
       last_value(title IGNORE NULLS) OVER (ORDER BY row_pos) AS title, email, employee.domain,
       CASE WHEN coalesce(employee.company_ein, '') = '' AND lookup.domain <> ''
            THEN lookup.company_ein ELSE employee.company_ein END AS company_ein,
       start_date, notes,
       if(cached.domain IS NULL, sample_response.industry, response.industry) AS industry,
       if(cached.domain IS NULL, sample_response.revenue, response.revenue) AS revenue,
       if(cached.domain IS NULL, sample_response.headcount, response.headcount) AS headcount
FROM (SELECT *, (SELECT sample_response FROM enrichment_template) AS sample_response
      FROM stage_employees WHERE email_valid) employee
LEFT JOIN company_lookup lookup ON lookup.domain = employee.domain
LEFT JOIN enrichment_cache cached ON cached.domain = employee.domain
