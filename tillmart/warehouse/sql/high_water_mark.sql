SELECT coalesce(max(invoice_date), TIMESTAMP '1900-01-01') AS mark FROM mart_orders
