WITH declared (feed, column_name) AS (
    SELECT 'employees', unnest(['person_id', 'full_name', 'title', 'email', 'company_ein',
                                'start_date', 'notes'])
    UNION ALL
    SELECT 'plans', unnest(['company_ein', 'plan_type', 'carrier_name', 'start_date', 'end_date'])
    UNION ALL
    SELECT 'claims', unnest(['claim_id', 'company_ein', 'service_date', 'amount', 'claim_type'])
), records (feed, record) AS (
    SELECT 'employees', to_json(employees_raw) FROM employees_raw
    UNION ALL SELECT 'plans', to_json(plans_raw) FROM plans_raw
    UNION ALL SELECT 'claims', to_json(claims_raw) FROM claims_raw
), counts AS (
    SELECT feed, column_name, record ->> column_name AS text, count(record) AS n,
           column_name NOT IN ('person_id', 'claim_id', 'amount') AS is_text
    FROM declared LEFT JOIN records USING (feed)
    GROUP BY feed, column_name, text
)
SELECT feed, column_name, sum(n)::BIGINT AS n_rows, sum(if(text IS NULL, n, 0))::BIGINT AS n_null,
       count(text) AS n_distinct, max(if(text IS NULL, 0, n)) AS top_count,
       CASE WHEN is_text
            THEN sum(if(regexp_full_match(text, '[\t-\r\x85\p{Z}]*'), n, 0))::BIGINT
            END AS n_blank,
       CASE WHEN is_text THEN coalesce(max(length(text)), 0) END AS max_length
FROM counts
GROUP BY feed, column_name, is_text
