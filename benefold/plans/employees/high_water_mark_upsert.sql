-- uses: typed_employees
WITH latest AS (
    SELECT 'employees' AS source, max(start_day)::VARCHAR || ' 00:00:00' AS last_ts
    FROM typed_employees
    WHERE email_valid
    HAVING count(start_day) > 0
)
SELECT * FROM load_marks ANTI JOIN latest USING (source)
UNION ALL
SELECT * FROM latest
