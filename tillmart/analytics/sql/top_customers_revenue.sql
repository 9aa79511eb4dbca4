SELECT customer_id, country, sum(revenue)::DECIMAL(18, 2) AS revenue
FROM (${sales_fact_table})
GROUP BY ALL
ORDER BY 3 DESC NULLS LAST, customer_id
LIMIT 10
