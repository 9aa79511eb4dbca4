SELECT date_trunc('month', invoice_date)::DATE AS month_start, count(*) AS orders_count
FROM mart_orders
WHERE month_start IS NOT NULL
GROUP BY ALL
