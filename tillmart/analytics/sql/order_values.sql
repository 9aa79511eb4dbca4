SELECT invoice_no, customer_id, invoice_date, date_trunc('month', invoice_date)::DATE AS month_start,
       sum(amount) AS amount
FROM (${priced_items})
JOIN mart_orders USING (invoice_no)
WHERE invoice_date IS NOT NULL
GROUP BY ALL
