-- uses: feed_rows
WITH calendar AS (
    SELECT feed, unnest(generate_series(min(updated_at)::DATE, max(updated_at)::DATE,
                                        INTERVAL 1 DAY))::DATE AS load_day
    FROM feed_rows
    GROUP BY feed
), volumes AS (
    SELECT feed, load_day, count(updated_at) AS n_rows,
           lag(n_rows) OVER (PARTITION BY feed ORDER BY load_day) AS previous
    FROM calendar
    LEFT JOIN (SELECT *, updated_at::DATE AS load_day FROM feed_rows) USING (feed, load_day)
    GROUP BY feed, load_day
)
SELECT feed, load_day, n_rows, n_rows - previous AS delta,
       CASE WHEN previous = 0 THEN if(n_rows > 0, 999, 0)
            ELSE 100 * delta / previous END AS pct_change
FROM volumes
