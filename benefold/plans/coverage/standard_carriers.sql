-- uses: typed_plans
SELECT plans.*, coalesce(carrier, spelling) AS carrier,
       carrier_aliases.carrier IS NOT NULL AS listed
FROM (SELECT *, nullif(lower(trim(regexp_replace(carrier_name, '[\t-\r\x85\p{Z}]+', ' ', 'g'))), '')
                AS spelling
      FROM typed_plans) plans
LEFT JOIN carrier_aliases USING (spelling)
