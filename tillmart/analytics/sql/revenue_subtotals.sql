SELECT grain,
       CASE WHEN grain IN ('country_month', 'country') THEN country END AS country,
       CASE WHEN grain IN ('country_month', 'month') THEN month_start END AS month_start,
       sum(revenue)::DECIMAL(18, 2) AS revenue,
       count(DISTINCT invoice_no) AS orders_count,
       count(DISTINCT customer_id) AS customers_count
FROM (
    SELECT *, unnest(['country_month', 'country', 'month', 'total']) AS grain
    FROM (${sales_fact_table})
    WHERE invoice_date IS NOT NULL
)
GROUP BY 1, 2, 3
