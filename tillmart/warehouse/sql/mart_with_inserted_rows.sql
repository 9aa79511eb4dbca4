-- Table definitions that stand in for the mart. The enclosing statement defines inserted_rows.
grown AS (FROM (${mart_rows}) UNION ALL BY NAME FROM inserted_rows),
mart_customers AS (SELECT customer_id, country FROM grown WHERE table_name = 'customers'),
mart_products AS (SELECT stock_code, description, unit_price FROM grown WHERE table_name = 'products'),
mart_orders AS (SELECT invoice_no, customer_id, invoice_date FROM grown WHERE table_name = 'orders'),
mart_order_items AS (SELECT invoice_no, stock_code, quantity FROM grown WHERE table_name = 'order_items')
