SELECT invoice_no, stock_code, sum(quantity)::BIGINT AS quantity
FROM (${clean_lines})
WHERE stock_code IS NOT NULL
GROUP BY invoice_no, stock_code
