-- uses: typed_employees
SELECT person_id, full_name, title, email, company_ein, start_day AS start_date, notes, updated_at,
       min(updated_at) OVER (PARTITION BY person_id) AS first_seen_at
FROM typed_employees
WHERE person_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY person_id ORDER BY updated_at DESC, row_pos DESC) = 1
