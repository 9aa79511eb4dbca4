SELECT DISTINCT invoice_no, stock_code, quantity, customer_id, invoice_date
FROM staged_order_items
JOIN staged_orders USING (invoice_no)
