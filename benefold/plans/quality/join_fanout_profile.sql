WITH rights AS (
    SELECT pair, company_ein, count(*) AS right_rows
    FROM (SELECT 'claims_plans' AS pair, company_ein FROM plans_raw
          UNION ALL SELECT 'claims_employees', company_ein FROM employees_raw
          UNION ALL SELECT 'claims_lookup', company_ein FROM company_lookup)
    GROUP BY ALL
)
SELECT pair, company_ein, left_rows, right_rows, left_rows * right_rows AS matched_rows,
       matched_rows / sum(matched_rows) OVER (PARTITION BY pair) AS share,
       left_rows > 1 AND right_rows > 1 AS many_to_many
FROM rights
JOIN (SELECT company_ein, count(*) AS left_rows FROM claims_raw GROUP BY ALL) USING (company_ein)
