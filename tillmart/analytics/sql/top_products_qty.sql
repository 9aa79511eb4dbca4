SELECT stock_code, description, sum(quantity)::BIGINT AS total_qty
FROM (${priced_items})
GROUP BY ALL
ORDER BY total_qty DESC NULLS LAST, stock_code
LIMIT 10
