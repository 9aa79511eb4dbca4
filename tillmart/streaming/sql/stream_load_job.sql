-- Each table is modelled per delivery; a new key keeps its earliest row that is fit and has its parents.
WITH sales AS (${clean_lines}),
new_customers AS (
    SELECT DISTINCT ON (customer_id) *
    FROM (
        SELECT delivered_on, customer_id,
               last(country ORDER BY invoice_date, line_id) FILTER (country IS NOT NULL) AS country
        FROM sales ANTI JOIN mart_customers USING (customer_id)
        GROUP BY ALL
    )
    WHERE coalesce(length(country), 0) <= 100
    ORDER BY delivered_on
),
new_products AS (
    SELECT DISTINCT ON (stock_code) *
    FROM (
        SELECT delivered_on, stock_code,
               last(description ORDER BY invoice_date, line_id) FILTER (description IS NOT NULL) AS description,
               last(unit_price ORDER BY invoice_date, line_id) AS unit_price
        FROM sales ANTI JOIN mart_products USING (stock_code)
        GROUP BY ALL
    )
    WHERE length(stock_code) <= 50 AND coalesce(length(description), 0) <= 255
    ORDER BY delivered_on
),
new_orders AS (
    SELECT DISTINCT ON (invoice_no) sent.*
    FROM (
        SELECT delivered_on, invoice_no, first(customer_id ORDER BY invoice_date, line_id) AS customer_id,
               min(invoice_date) AS invoice_date
        FROM sales ANTI JOIN mart_orders USING (invoice_no)
        GROUP BY ALL
    ) sent
    LEFT JOIN new_customers USING (customer_id)
    WHERE length(invoice_no) <= 50
      AND (new_customers.delivered_on <= sent.delivered_on OR customer_id IN (SELECT customer_id FROM mart_customers))
    ORDER BY sent.delivered_on
),
new_items AS (
    SELECT DISTINCT ON (invoice_no, stock_code) sent.*
    FROM (
        SELECT delivered_on, invoice_no, stock_code, sum(quantity)::BIGINT AS quantity
        FROM sales ANTI JOIN mart_order_items USING (invoice_no, stock_code)
        GROUP BY ALL
    ) sent
    LEFT JOIN new_orders USING (invoice_no)
    LEFT JOIN new_products USING (stock_code)
    WHERE length(invoice_no) <= 50 AND length(stock_code) <= 50
      AND (new_orders.delivered_on <= sent.delivered_on OR invoice_no IN (SELECT invoice_no FROM mart_orders))
      AND (new_products.delivered_on <= sent.delivered_on OR stock_code IN (SELECT stock_code FROM mart_products))
    ORDER BY sent.delivered_on
)
SELECT table_name, invoice_no, stock_code, customer_id, country, description, unit_price, invoice_date, quantity
FROM (
    SELECT 'customers' AS table_name, * FROM new_customers
    UNION ALL BY NAME SELECT 'products' AS table_name, * FROM new_products
    UNION ALL BY NAME SELECT 'orders' AS table_name, * FROM new_orders
    UNION ALL BY NAME SELECT 'order_items' AS table_name, * FROM new_items
)
