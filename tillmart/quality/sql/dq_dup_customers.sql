SELECT customer_id, count(*) AS cnt
FROM staged_customers
GROUP BY ALL
HAVING cnt > 1
