SELECT stock_code, count(*) AS cnt
FROM staged_products
GROUP BY ALL
HAVING cnt > 1
