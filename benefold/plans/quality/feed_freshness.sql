-- uses: feed_rows
SELECT wanted.feed, company_name AS company_ein, max(updated_at) AS last_updated_at,
       (SELECT max(updated_at)::DATE FROM feed_rows) - last_updated_at::DATE AS age_days,
       CASE WHEN last_updated_at IS NULL THEN 'never'
            WHEN last_updated_at::DATE + max_age < (SELECT max(updated_at)::DATE FROM feed_rows)
            THEN 'stale'
            ELSE 'fresh' END AS status
FROM (SELECT company_name, unnest(['claims', 'employees', 'plans']) AS feed,
             unnest([30, 90, 365]) AS max_age
      FROM expected_headcounts) wanted
LEFT JOIN feed_rows ON feed_rows.feed = wanted.feed AND feed_rows.company_ein = company_name
GROUP BY wanted.feed, company_name, max_age
