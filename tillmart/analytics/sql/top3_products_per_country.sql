SELECT *, (dense_rank() OVER (PARTITION BY country ORDER BY revenue DESC NULLS LAST))::INTEGER AS rnk
FROM (
    SELECT country, stock_code, description, sum(revenue)::DECIMAL(18, 2) AS revenue
    FROM (${sales_fact_table})
    GROUP BY ALL
)
QUALIFY rnk <= 3
