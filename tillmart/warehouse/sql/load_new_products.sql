SELECT stock_code, description, unit_price
FROM (${outcomes_by_mark})
WHERE table_name = 'products' AND outcome = 'inserted'
