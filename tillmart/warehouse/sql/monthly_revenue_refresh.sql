WITH inserted_rows AS (${load_by_key})
SELECT month_start, earlier.revenue AS revenue_before, later.revenue AS revenue_after
FROM (WITH ${mart_with_inserted_rows} FROM (${monthly_revenue})) later
LEFT JOIN (${monthly_revenue}) earlier USING (month_start)
