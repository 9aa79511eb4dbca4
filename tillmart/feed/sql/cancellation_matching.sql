SELECT cancellation.line_id,
       -cancellation.quantity::BIGINT AS cancelled_quantity,
       sale.line_id AS sale_line_id,
       sale.invoice_no AS sale_invoice_no,
       sale.quantity AS sold_quantity,
       date_diff('minute', sale.invoice_date, cancellation.invoice_date) AS minutes_after
FROM (${cancellation_lines}) cancellation
LEFT JOIN (${clean_lines}) sale
       ON sale.customer_id = cancellation.customer_id
      AND sale.stock_code = cancellation.stock_code
      AND sale.invoice_date <= cancellation.invoice_date
QUALIFY row_number() OVER (PARTITION BY cancellation.line_id ORDER BY sale.invoice_date DESC, sale.line_id DESC) = 1
