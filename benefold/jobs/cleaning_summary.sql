-- uses: stage_employees, enrichment_cache_refresh, high_water_mark_upsert
SELECT count(*) FILTER (email_valid) AS clean_rows,
       count(*) FILTER (NOT email_valid) AS rejected_rows,
       count(*) FILTER (NOT email_valid OR start_date IS NULL) AS error_rows,
       (SELECT count(*) FROM enrichment_cache_refresh) AS cache_entries,
       (SELECT last_ts FROM high_water_mark_upsert WHERE source = 'employees') AS last_ts
FROM stage_employees
