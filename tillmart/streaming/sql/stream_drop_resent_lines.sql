SELECT *
FROM invoice_lines line
ANTI JOIN invoice_lines earlier
       ON line.delivered_on - earlier.delivered_on BETWEEN 1 AND 30
      AND line.invoice_no IS NOT DISTINCT FROM earlier.invoice_no
      AND line.stock_code IS NOT DISTINCT FROM earlier.stock_code
      AND line.description IS NOT DISTINCT FROM earlier.description
      AND line.quantity IS NOT DISTINCT FROM earlier.quantity
      AND line.invoice_date IS NOT DISTINCT FROM earlier.invoice_date
      AND line.unit_price IS NOT DISTINCT FROM earlier.unit_price
      AND line.customer_id IS NOT DISTINCT FROM earlier.customer_id
      AND line.country IS NOT DISTINCT FROM earlier.country
