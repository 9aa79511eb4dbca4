SELECT count(customer_id) AS orphan_orders_customers
FROM staged_orders
ANTI JOIN staged_customers USING (customer_id)
