-- uses: typed_employees
SELECT person_id AS row_id,
       CASE WHEN email_valid THEN 'start_date' ELSE 'email' END AS field,
       CASE WHEN email_valid THEN 'missing'
            ELSE 'bad_email:' || coalesce(bare_email, 'nan') END AS error_reason
FROM (SELECT DISTINCT * EXCLUDE (row_pos, updated_at, start_date) FROM typed_employees)
WHERE NOT email_valid OR start_day IS NULL
