WITH mart_customers AS (FROM staged_customers LIMIT 0),
mart_products AS (FROM staged_products LIMIT 0),
mart_orders AS (FROM staged_orders LIMIT 0),
mart_order_items AS (FROM staged_order_items LIMIT 0)
SELECT * EXCLUDE (present) FROM (${load_job})
