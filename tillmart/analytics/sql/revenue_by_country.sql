SELECT country, sum(revenue)::DECIMAL(18, 2) AS revenue
FROM (${sales_fact_table})
GROUP BY ALL
ORDER BY 2 DESC NULLS LAST, country NULLS FIRST
LIMIT 20
