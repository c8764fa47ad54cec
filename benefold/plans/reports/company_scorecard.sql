-- uses: coverage_gaps_report, cost_spikes_report, roster_mismatch_report
WITH gaps AS (
    SELECT company_name, count(*) AS n_gaps, max(gap_end - gap_start + 1) AS longest_gap_days
    FROM coverage_gaps_report GROUP BY ALL
), spikes AS (
    SELECT company_name, count(*) AS n_spikes, max(window_end) AS last_spike_day
    FROM cost_spikes_report GROUP BY ALL
)
SELECT company_name, coalesce(n_gaps, 0) AS n_gaps, longest_gap_days,
       coalesce(n_spikes, 0) AS n_spikes, last_spike_day, coalesce(observed, 0) AS observed,
       coalesce(expected, 0) AS expected, coalesce(severity, 'Unknown') AS severity
FROM gaps
FULL JOIN spikes USING (company_name)
FULL JOIN roster_mismatch_report USING (company_name)
WHERE company_name <> ''
