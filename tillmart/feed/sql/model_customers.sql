SELECT customer_id, last(country ORDER BY invoice_date, line_id) FILTER (country IS NOT NULL) AS country
FROM (${clean_lines})
GROUP BY customer_id
