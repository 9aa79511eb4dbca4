WITH codes AS (
    SELECT stock_code,
           translate(rtrim(stock_code, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS folded_code
    FROM (SELECT stock_code FROM invoice_lines UNION SELECT stock_code FROM mart_products)
    WHERE stock_code IS NOT NULL
)
SELECT stock_code, folded_code,
       count(*) OVER (PARTITION BY folded_code) AS spellings,
       (SELECT count(*) FROM invoice_lines line WHERE line.stock_code = codes.stock_code) AS feed_lines,
       stock_code IN (SELECT stock_code FROM mart_products) AS in_mart
FROM codes
QUALIFY spellings > 1
