SELECT stock_code,
       last(description ORDER BY invoice_date, line_id) FILTER (description IS NOT NULL) AS description,
       last(unit_price ORDER BY invoice_date, line_id) AS unit_price
FROM (${clean_lines})
WHERE stock_code IS NOT NULL
GROUP BY stock_code
