SELECT month_start, sum(amount)::DECIMAL(18, 2) AS revenue
FROM (${order_values})
GROUP BY ALL
