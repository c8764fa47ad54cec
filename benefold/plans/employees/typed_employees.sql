-- Every employee row, with its start also as a day and its email taken apart.
SELECT *,
       CASE WHEN regexp_full_match(start_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
             AND start_date >= '0001'
            THEN try_cast(start_date AS DATE) END AS start_day,
       regexp_replace(email, '^[\t-\r\x85\p{Z}]+|[\t-\r\x85\p{Z}]+$', '', 'g') AS bare_email,
       coalesce(regexp_matches(bare_email, '^[^@]+@[^@]+\.[^@]+'), false) AS email_valid,
       CASE WHEN contains(email, '@')
            THEN lower(regexp_replace(bare_email, '(?s)^.*@[\t-\r\x85\p{Z}]*', '')) END AS domain
FROM employees_raw
