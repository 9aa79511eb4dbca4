-- An expression: the primary key of a row of any of the four tables, as a list of texts.
CASE table_name WHEN 'customers' THEN [customer_id::VARCHAR]
                WHEN 'products' THEN [stock_code]
                WHEN 'orders' THEN [invoice_no]
                ELSE [invoice_no, stock_code] END
