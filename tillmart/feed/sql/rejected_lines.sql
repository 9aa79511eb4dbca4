SELECT raw.*,
       CASE WHEN typed.customer_id IS NULL THEN 'no_customer'
            WHEN typed.invoice_date IS NULL THEN 'bad_date'
            WHEN typed.invoice_no IS NULL THEN 'no_invoice'
            WHEN starts_with(typed.invoice_no, 'C') THEN 'cancelled'
            WHEN coalesce(typed.quantity, 0) <= 0 THEN 'bad_quantity'
            ELSE 'bad_price' END AS reason
FROM invoice_lines raw
JOIN (${typed_lines}) typed USING (line_id)
WHERE line_id NOT IN (SELECT line_id FROM (${clean_lines}))
