WITH revenues AS (
    SELECT stock_code, sum(amount)::DECIMAL(18, 2) AS revenue FROM (${priced_items}) GROUP BY ALL HAVING revenue > 0
)
SELECT *,
       row_number() OVER ranking AS revenue_rank,
       (sum(revenue) OVER ranking)::DECIMAL(28, 2) AS cumulative_revenue,
       CASE WHEN cumulative_revenue - revenue < 0.80 * sum(revenue) OVER () THEN 'A'
            WHEN cumulative_revenue - revenue < 0.95 * sum(revenue) OVER () THEN 'B'
            ELSE 'C' END AS abc_class
FROM revenues
WINDOW ranking AS (ORDER BY revenue DESC, stock_code)
