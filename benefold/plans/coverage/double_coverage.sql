-- uses: turning_days, proper_plans
WITH levels AS (
    SELECT turn.*, count(DISTINCT carrier_name) AS carriers
    FROM turning_days turn
    LEFT JOIN proper_plans term
           ON term.company_ein = turn.company_ein AND term.plan_type = turn.plan_type
          AND day BETWEEN start_date AND coalesce(end_date, day)
    GROUP BY ALL
), spans AS (
    SELECT *, lead(day) OVER in_order - 1 AS last_day, sum((carriers < 2)::INT) OVER in_order AS run
    FROM levels
    WINDOW in_order AS (PARTITION BY company_ein, plan_type ORDER BY day)
)
SELECT company_ein, plan_type, min(day) AS overlap_start,
       last(last_day ORDER BY day) AS overlap_end, max(carriers) AS max_carriers
FROM spans
WHERE carriers >= 2
GROUP BY company_ein, plan_type, run
