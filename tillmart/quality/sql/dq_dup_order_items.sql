SELECT invoice_no, stock_code, count(*) AS cnt
FROM staged_order_items
GROUP BY ALL
HAVING cnt > 1
