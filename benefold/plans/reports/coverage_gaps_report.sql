-- uses: typed_plans
SELECT coalesce(company_ein, '') AS company_name,
       lag(end_day) OVER in_order + 1 AS gap_start,
       start_day - 1 AS gap_end,
       gap_start - gap_end AS gap_length_days,
       lag(carrier_name) OVER in_order AS previous_carrier,
       carrier_name AS next_carrier
FROM typed_plans
WINDOW in_order AS (PARTITION BY company_ein, plan_type
                    ORDER BY start_day NULLS LAST, end_day NULLS LAST, carrier_name NULLS LAST)
QUALIFY start_day - lag(end_day) OVER in_order > 7
