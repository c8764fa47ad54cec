-- uses: raw_cost_windows, staged_cost_windows
SELECT raw.company_ein, raw.window_end,
       raw.c::DECIMAL(28, 2) AS raw_90d_cost, staged.c::DECIMAL(28, 2) AS staged_90d_cost,
       CASE WHEN NOT staged.spikes THEN 'raw_only'
            WHEN NOT raw.spikes THEN 'staged_only'
            ELSE 'both' END AS found_in
FROM raw_cost_windows raw
JOIN staged_cost_windows staged
  ON raw.company_ein IS NOT DISTINCT FROM staged.company_ein AND raw.window_end = staged.window_end
WHERE raw.spikes OR staged.spikes
