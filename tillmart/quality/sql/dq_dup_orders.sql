SELECT invoice_no, count(*) AS cnt
FROM staged_orders
GROUP BY ALL
HAVING cnt > 1
