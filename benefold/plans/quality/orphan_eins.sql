-- uses: feed_rows
WITH known (ein) AS (
    SELECT company_ein FROM company_lookup UNION SELECT company_name FROM expected_headcounts
), orphans AS (
    SELECT feed, company_ein, count(*) AS n_rows,
           regexp_replace(company_ein, '[^0-9]', '', 'g') AS digits
    FROM feed_rows ANTI JOIN known ON ein = company_ein
    GROUP BY feed, company_ein
)
SELECT feed, company_ein, n_rows, ein AS repaired_ein
FROM orphans LEFT JOIN known ON length(digits) = 9 AND ein = digits[:2] || '-' || digits[3:]
