WITH ranked AS (
    SELECT line_id, stock_code, unit_price,
           row_number() OVER (PARTITION BY stock_code ORDER BY unit_price) AS place,
           count(*) OVER (PARTITION BY stock_code) AS n,
           row_number() OVER (PARTITION BY stock_code ORDER BY invoice_date DESC, line_id DESC) = 1 AS sets_latest_price
    FROM (${clean_lines})
    WHERE stock_code IS NOT NULL
)
SELECT line_id, stock_code, unit_price, median_price, sets_latest_price
FROM ranked
JOIN (SELECT stock_code, unit_price AS median_price FROM ranked WHERE place = (n + 1) // 2) USING (stock_code)
WHERE unit_price > 5 * median_price OR 5 * unit_price < median_price
