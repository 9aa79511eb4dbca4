SELECT invoice_no, customer_id, invoice_date
FROM (${clean_lines})
QUALIFY row_number() OVER (PARTITION BY invoice_no ORDER BY invoice_date, line_id) = 1
