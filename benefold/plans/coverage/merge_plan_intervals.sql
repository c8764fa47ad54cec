-- uses: stage_plans
WITH flagged AS (
    SELECT *, row_number() OVER in_order AS place,
           CASE WHEN start_date - lag(end_date) OVER in_order <= 1 THEN 0 ELSE 1 END AS opens
    FROM (SELECT DISTINCT company_ein, plan_type, start_date, end_date FROM stage_plans)
    WINDOW in_order AS (PARTITION BY company_ein, plan_type
                        ORDER BY start_date NULLS LAST, end_date NULLS LAST)
)
SELECT company_ein, plan_type, min(start_date) AS start_date, max(end_date) AS end_date
FROM (SELECT *, sum(opens) OVER (PARTITION BY company_ein, plan_type ORDER BY place) AS run
      FROM flagged)
GROUP BY company_ein, plan_type, run
