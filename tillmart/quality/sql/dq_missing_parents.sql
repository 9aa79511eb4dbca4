SELECT 'customers' AS table_name, NULL::VARCHAR AS invoice_no, NULL::VARCHAR AS stock_code, customer_id,
       count(*) AS waiting_rows
FROM staged_orders ANTI JOIN staged_customers USING (customer_id)
WHERE customer_id IS NOT NULL
GROUP BY customer_id
UNION ALL
SELECT 'products', NULL, stock_code, NULL, count(*)
FROM staged_order_items ANTI JOIN staged_products USING (stock_code)
WHERE stock_code IS NOT NULL
GROUP BY stock_code
UNION ALL
SELECT 'orders', invoice_no, NULL, NULL, count(*)
FROM staged_order_items ANTI JOIN staged_orders USING (invoice_no)
WHERE invoice_no IS NOT NULL
GROUP BY invoice_no
