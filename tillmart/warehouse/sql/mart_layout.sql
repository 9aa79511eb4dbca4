SELECT table_name, coalesce(stock_code, customer_id::VARCHAR) AS key_value,
       count(*) AS row_count, min(invoice_no) AS first_invoice, max(invoice_no) AS last_invoice
FROM (${mart_rows})
WHERE table_name IN ('orders', 'order_items')
GROUP BY table_name, key_value
