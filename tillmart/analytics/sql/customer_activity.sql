SELECT customer_id,
       ((SELECT max(invoice_date) FROM mart_orders)::DATE - max(invoice_date)::DATE)::INTEGER AS recency_days,
       count(DISTINCT invoice_no) AS orders_count,
       coalesce(sum(amount), 0)::DECIMAL(18, 2) AS revenue
FROM mart_orders
LEFT JOIN (${priced_items}) USING (invoice_no)
WHERE customer_id IS NOT NULL AND invoice_date IS NOT NULL
GROUP BY customer_id
