SELECT stock_code, count(*) AS line_count,
       regr_slope(ln(quantity), ln(unit_price)) AS elasticity,
       regr_intercept(ln(quantity), ln(unit_price)) AS intercept
FROM (${clean_lines})
WHERE stock_code IS NOT NULL
GROUP BY stock_code
HAVING line_count >= 30 AND count(DISTINCT unit_price) > 1 AND count(DISTINCT quantity) > 1
