-- The distinct plans that cover at least one day.
-- uses: stage_plans
SELECT * FROM stage_plans WHERE start_date <= coalesce(end_date, start_date)
