WITH sightings AS (
    SELECT updated_at::DATE AS load_day, claim_id IS NOT NULL AS has_id,
           row_number() OVER (PARTITION BY claim_id ORDER BY updated_at) = 1 AS first_of_id,
           row_number() OVER (PARTITION BY claim_id, company_ein, service_date, amount, claim_type
                              ORDER BY updated_at) = 1 AS first_of_content
    FROM claims_raw
)
SELECT load_day, count(*) AS n_rows,
       count(*) FILTER (has_id AND first_of_id) AS n_new_claims,
       count(*) FILTER (has_id AND first_of_content) - n_new_claims AS n_revisions,
       count(*) FILTER (NOT has_id AND first_of_content) AS n_without_id,
       n_rows - n_new_claims - n_revisions - n_without_id AS n_repeats
FROM sightings
GROUP BY load_day
