-- uses: raw_cost_windows, typed_claims
SELECT spike.company_ein, window_end,
       row_number() OVER (PARTITION BY spike.company_ein, window_end
                          ORDER BY amount DESC, service_day DESC, claim_id NULLS LAST) AS place,
       claim_id, service_day AS service_date, amount, amount::DOUBLE / c::DOUBLE AS share
FROM raw_cost_windows spike
JOIN typed_claims claim ON claim.company_ein IS NOT DISTINCT FROM spike.company_ein
                       AND service_day BETWEEN window_end - 89 AND window_end
WHERE spikes AND amount > 0
QUALIFY place <= 3
