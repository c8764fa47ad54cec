-- uses: repaired_employees, notes_attributes
SELECT row_pos, employee_id, full_name, title, email, company_ein, start_date, notes,
       coalesce(pairs, '') AS notes_parsed, industry, revenue, headcount
FROM repaired_employees
LEFT JOIN (SELECT row_pos, string_agg(note_key || ':' || note_value, ';' ORDER BY note_key) AS pairs
           FROM notes_attributes GROUP BY row_pos) USING (row_pos)
