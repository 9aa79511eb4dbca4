SELECT *
FROM (${typed_lines})
WHERE customer_id IS NOT NULL AND invoice_date IS NOT NULL AND starts_with(invoice_no, 'C')
  AND quantity < 0 AND unit_price > 0
