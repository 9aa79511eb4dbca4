SELECT *
FROM (${model_products})
JOIN (SELECT stock_code, max(invoice_date) AS last_sold_at FROM (${clean_lines}) GROUP BY ALL) USING (stock_code)
