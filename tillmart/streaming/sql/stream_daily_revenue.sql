SELECT invoice_date::DATE AS sale_day, country, count(*) AS line_count, sum(quantity)::BIGINT AS units,
       sum(quantity::DECIMAL(19, 0) * unit_price)::DECIMAL(18, 2) AS revenue
FROM (${clean_lines})
GROUP BY ALL
