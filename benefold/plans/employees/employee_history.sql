WITH sightings AS (
    SELECT person_id, updated_at, company_ein, title, email FROM employees_raw
    WHERE person_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY person_id, updated_at ORDER BY row_pos DESC) = 1
), openers AS (
    SELECT * FROM sightings
    WINDOW earlier AS (PARTITION BY person_id ORDER BY updated_at)
    QUALIFY row_number() OVER earlier = 1
         OR company_ein IS DISTINCT FROM lag(company_ein) OVER earlier
         OR title IS DISTINCT FROM lag(title) OVER earlier
         OR email IS DISTINCT FROM lag(email) OVER earlier
)
SELECT person_id, row_number() OVER person AS version_no, company_ein, title, email,
       updated_at AS valid_from, lead(updated_at) OVER person AS valid_to
FROM openers
WINDOW person AS (PARTITION BY person_id ORDER BY updated_at)
