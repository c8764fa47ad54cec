-- uses: typed_employees
WITH loads AS (
    SELECT updated_at::DATE AS load_day, start_day,
           max(start_day) OVER (
               ORDER BY load_day RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING
           ) AS mark_before
    FROM typed_employees
    WHERE email_valid
)
SELECT load_day, mark_before,
       count(start_day) FILTER (mark_before IS NULL OR start_day > mark_before) AS n_loaded,
       count(*) FILTER (start_day <= mark_before) AS n_missed,
       count(*) FILTER (start_day IS NULL) AS n_undated
FROM loads
GROUP BY load_day, mark_before
