SELECT (SELECT count(*) - count(customer_id) FROM staged_customers) AS null_customer_id,
       (SELECT count(*) - count(stock_code) FROM staged_products) AS null_stock_code,
       (SELECT count(*) - count(invoice_no) FROM staged_orders) AS null_invoice_no
