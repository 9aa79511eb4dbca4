SELECT invoice_no, stock_code, customer_id, country, invoice_date,
       date_trunc('month', invoice_date)::DATE AS month_start,
       description, quantity, unit_price, amount AS revenue
FROM (${priced_items})
JOIN mart_orders USING (invoice_no)
JOIN mart_customers USING (customer_id)
