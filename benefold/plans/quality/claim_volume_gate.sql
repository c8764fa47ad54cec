-- uses: row_count_deltas
WITH days AS (
    SELECT load_day, n_rows,
           CASE WHEN count(*) OVER before = 28 THEN sum(n_rows) OVER before END AS recent
    FROM row_count_deltas
    WHERE feed = 'claims'
    WINDOW before AS (ORDER BY load_day ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)
)
SELECT load_day, n_rows, recent / 28 AS baseline,
       CASE WHEN 28 * n_rows > 3 * recent THEN 'too_high'
            WHEN 84 * n_rows < recent THEN 'too_low'
            ELSE 'pass' END AS verdict,
       if(verdict = 'pass', n_rows, 0) AS n_published
FROM days
