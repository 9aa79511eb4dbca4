SELECT *, (dense_rank() OVER (PARTITION BY country ORDER BY revenue DESC))::INTEGER AS rnk
FROM (
    SELECT buyer.country, stock_code, sum(quantity::DECIMAL(19, 0) * product.unit_price)::DECIMAL(18, 2) AS revenue
    FROM (${clean_lines})
    JOIN mart_customers buyer USING (customer_id)
    JOIN mart_products product USING (stock_code)
    WHERE product.unit_price IS NOT NULL
    GROUP BY ALL
)
QUALIFY rnk <= 3
