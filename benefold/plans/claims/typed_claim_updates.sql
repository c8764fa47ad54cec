-- Every row of the next delivery, with its service date also as a day.
SELECT *,
       CASE WHEN regexp_full_match(service_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
             AND service_date >= '0001'
            THEN try_cast(service_date AS DATE) END AS service_day
FROM claim_updates
