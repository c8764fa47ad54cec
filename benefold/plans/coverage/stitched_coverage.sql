-- A period opens on each start whose previous day no plan covers.
-- uses: proper_plans
WITH terms AS (
    SELECT DISTINCT company_ein, plan_type, start_date, end_date FROM proper_plans
), flagged AS (
    SELECT *, NOT EXISTS (
        SELECT 1 FROM terms other
        WHERE other.company_ein IS NOT DISTINCT FROM term.company_ein
          AND other.plan_type IS NOT DISTINCT FROM term.plan_type
          AND other.start_date < term.start_date
          AND coalesce(other.end_date >= term.start_date - 1, true)) AS opens
    FROM terms term
)
SELECT company_ein, plan_type, period_start AS start_date,
       CASE WHEN count(end_date) = count(*) THEN max(end_date) END AS end_date,
       count(*) AS n_terms
FROM (SELECT *, max(CASE WHEN opens THEN start_date END)
                OVER (PARTITION BY company_ein, plan_type ORDER BY start_date) AS period_start
      FROM flagged)
GROUP BY company_ein, plan_type, period_start
