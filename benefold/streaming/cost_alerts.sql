-- uses: raw_cost_windows
SELECT company_ein, window_end, p::DECIMAL(28, 2) AS prev_90d_cost,
       c::DECIMAL(28, 2) AS current_90d_cost
FROM raw_cost_windows
WHERE spikes
