-- uses: turning_days, proper_plans
WITH states AS (
    SELECT turn.*, count(start_date) > 0 AS covered,
           first(carrier_name ORDER BY start_date DESC, carrier_name NULLS LAST) AS carrier_name
    FROM turning_days turn
    LEFT JOIN proper_plans term
           ON term.company_ein = turn.company_ein AND term.plan_type = turn.plan_type
          AND day BETWEEN start_date AND coalesce(end_date, day)
    GROUP BY turn.company_ein, turn.plan_type, day
)
SELECT * FROM states
WINDOW in_order AS (PARTITION BY company_ein, plan_type ORDER BY day)
QUALIFY covered IS DISTINCT FROM lag(covered) OVER in_order
     OR carrier_name IS DISTINCT FROM lag(carrier_name) OVER in_order
