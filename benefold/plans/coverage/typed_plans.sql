-- Every plan row, with its dates also as days.
SELECT *,
       CASE WHEN regexp_full_match(start_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
             AND start_date >= '0001'
            THEN try_cast(start_date AS DATE) END AS start_day,
       CASE WHEN regexp_full_match(end_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
             AND end_date >= '0001'
            THEN try_cast(end_date AS DATE) END AS end_day
FROM plans_raw
