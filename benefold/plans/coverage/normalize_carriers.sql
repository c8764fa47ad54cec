-- uses: standard_carriers
SELECT company_ein, plan_type, start_date, end_date, carrier_name, carrier, listed
FROM standard_carriers
