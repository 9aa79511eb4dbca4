WITH checks (table_name, check_name, violations) AS (
    SELECT 'customers', 'null_key', count(*) - count(customer_id) FROM staged_customers
    UNION ALL SELECT 'products', 'null_key', count(*) - count(stock_code) FROM staged_products
    UNION ALL SELECT 'orders', 'null_key', count(*) - count(invoice_no) FROM staged_orders
    UNION ALL SELECT 'order_items', 'null_key', count(*) - count(invoice_no || stock_code) FROM staged_order_items
    UNION ALL SELECT 'customers', 'repeated_key', count(*) - count(DISTINCT [customer_id]) FROM staged_customers
    UNION ALL SELECT 'products', 'repeated_key', count(*) - count(DISTINCT [stock_code]) FROM staged_products
    UNION ALL SELECT 'orders', 'repeated_key', count(*) - count(DISTINCT [invoice_no]) FROM staged_orders
    UNION ALL SELECT 'order_items', 'repeated_key', count(*) - count(DISTINCT [invoice_no, stock_code])
              FROM staged_order_items
    UNION ALL SELECT 'orders', 'unknown_customer', count(*)
              FROM staged_orders ANTI JOIN staged_customers USING (customer_id)
    UNION ALL SELECT 'order_items', 'unknown_order', count(*)
              FROM staged_order_items ANTI JOIN staged_orders USING (invoice_no)
    UNION ALL SELECT 'order_items', 'unknown_product', count(*)
              FROM staged_order_items ANTI JOIN staged_products USING (stock_code)
)
SELECT *, violations = 0 AS passed FROM checks
