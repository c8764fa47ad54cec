-- uses: first_starts
SELECT company_ein, last_day(month_start) AS month_end, count(*) AS n_active,
       count(*) FILTER (first_start >= month_start) AS n_joined
FROM first_starts
JOIN generate_series(DATE '2022-01-01', DATE '2024-12-01', INTERVAL 1 MONTH)
  AS calendar (month_start) ON first_start <= last_day(month_start)
GROUP BY company_ein, month_start
