SELECT table_name, invoice_no, stock_code, customer_id, country, description, unit_price, invoice_date, quantity
FROM (
    SELECT 'customers' AS table_name, * FROM mart_customers
    UNION ALL BY NAME SELECT 'products' AS table_name, * FROM mart_products
    UNION ALL BY NAME SELECT 'orders' AS table_name, * FROM mart_orders
    UNION ALL BY NAME SELECT 'order_items' AS table_name, * FROM mart_order_items
)
