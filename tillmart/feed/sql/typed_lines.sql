SELECT line_id, delivered_on, invoice_no, stock_code,
       ${stripped_description} AS description,
       quantity,
       ${time_of_line} AS invoice_date,
       ${price_of_line} AS unit_price,
       customer_id, country
FROM invoice_lines
