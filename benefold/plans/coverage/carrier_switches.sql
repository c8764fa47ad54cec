-- uses: standard_carriers
WITH terms AS (
    SELECT DISTINCT company_ein, plan_type, start_day, end_day, carrier
    FROM standard_carriers
    WHERE start_day <= coalesce(end_day, start_day)
      AND company_ein IS NOT NULL AND plan_type IS NOT NULL AND carrier IS NOT NULL
), pairs AS (
    SELECT company_ein, lag(carrier) OVER in_order AS previous_carrier, carrier AS next_carrier,
           start_day - lag(end_day) OVER in_order - 1 AS days_between
    FROM terms
    WINDOW in_order AS (PARTITION BY company_ein, plan_type
                        ORDER BY start_day, end_day NULLS LAST, carrier)
)
SELECT previous_carrier, next_carrier, count(*) AS n_handovers,
       count(DISTINCT company_ein) AS n_companies, count(*) FILTER (days_between >= 8) AS n_lapses
FROM pairs
WHERE previous_carrier IS NOT NULL
GROUP BY ALL
