-- Each distinct staged row with its outcome. The enclosing statement defines load_settings (by_mark).
WITH first_look AS (
    SELECT staged.* EXCLUDE (row_key, reason),
           CASE WHEN reason IS NOT NULL THEN 'unfit'
                WHEN stored.row_key IS NOT NULL THEN 'present'
                WHEN table_name = 'orders' AND (SELECT by_mark FROM load_settings)
                 AND (invoice_date > (${high_water_mark})) IS NOT TRUE THEN 'behind_mark' END AS outcome
    FROM (${screened_rows}) staged
    LEFT JOIN (SELECT table_name, ${key_of_row} AS row_key FROM (${mart_rows})) AS stored USING (table_name, row_key)
),
customers_after AS (
    SELECT customer_id FROM mart_customers
    UNION SELECT customer_id FROM first_look WHERE table_name = 'customers' AND outcome IS NULL
),
products_after AS (
    SELECT stock_code FROM mart_products
    UNION SELECT stock_code FROM first_look WHERE table_name = 'products' AND outcome IS NULL
),
orders_after AS (
    SELECT invoice_no FROM mart_orders
    UNION SELECT invoice_no FROM first_look
          WHERE table_name = 'orders' AND outcome IS NULL
            AND (customer_id IS NULL OR customer_id IN (FROM customers_after))
)
SELECT * REPLACE (
    CASE WHEN outcome IS NOT NULL THEN outcome
         WHEN table_name IN ('orders', 'order_items') AND invoice_no NOT IN (FROM orders_after) THEN 'orphan'
         WHEN table_name = 'order_items' AND stock_code NOT IN (FROM products_after) THEN 'orphan'
         ELSE 'inserted' END AS outcome
)
FROM first_look
