SELECT date_trunc('month', invoice_date)::DATE AS month_start,
       count(*) AS line_count,
       count(*) FILTER (line.unit_price <> product.unit_price) AS repriced_lines,
       sum(quantity::DECIMAL(19, 0) * line.unit_price)::DECIMAL(18, 2) AS line_revenue,
       sum(quantity::DECIMAL(19, 0) * product.unit_price)::DECIMAL(18, 2) AS repriced_revenue,
       (repriced_revenue - line_revenue)::DECIMAL(18, 2) AS gap
FROM (${clean_lines}) line
JOIN (${model_products}) product USING (stock_code)
GROUP BY month_start
