SELECT *,
       (sum(units) OVER (product RANGE INTERVAL 6 DAYS PRECEDING))::BIGINT AS units_7d,
       (sum(units) OVER (product RANGE INTERVAL 27 DAYS PRECEDING))::BIGINT AS units_28d
FROM (
    SELECT stock_code, invoice_date::DATE AS sale_day, sum(quantity)::BIGINT AS units
    FROM mart_order_items
    JOIN mart_orders USING (invoice_no)
    WHERE quantity > 0 AND invoice_date IS NOT NULL
    GROUP BY ALL
)
WINDOW product AS (PARTITION BY stock_code ORDER BY sale_day)
