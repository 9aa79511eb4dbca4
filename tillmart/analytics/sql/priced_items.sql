SELECT *, (quantity::DECIMAL(19, 0) * unit_price)::DECIMAL(21, 2) AS amount
FROM mart_order_items
JOIN mart_products USING (stock_code)
