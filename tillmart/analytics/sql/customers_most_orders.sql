SELECT customer_id, country, count(DISTINCT invoice_no) AS orders_count
FROM mart_customers
JOIN mart_orders USING (customer_id)
GROUP BY ALL
ORDER BY orders_count DESC, customer_id
LIMIT 20
