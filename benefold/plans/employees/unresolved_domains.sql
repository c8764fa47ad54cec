-- uses: typed_employees
WITH unlisted AS (
    SELECT domain, nullif(company_ein, '') AS ein,
           count(ein) OVER (PARTITION BY domain, company_ein) AS votes
    FROM typed_employees ANTI JOIN company_lookup USING (domain)
    WHERE email_valid
)
SELECT domain, count(*) AS n_rows, count(*) - count(ein) AS n_without_ein,
       first(ein ORDER BY votes DESC, ein) AS suggested_ein, max(votes) AS n_votes
FROM unlisted
GROUP BY domain
