SELECT table_name, invoice_no, stock_code, customer_id, country, description, unit_price, invoice_date, quantity
FROM (
    SELECT 'customers' AS table_name, * FROM staged_customers
    UNION ALL BY NAME SELECT 'products' AS table_name, * FROM staged_products
    UNION ALL BY NAME SELECT 'orders' AS table_name, * FROM staged_orders
    UNION ALL BY NAME SELECT 'order_items' AS table_name, * FROM staged_order_items
)
