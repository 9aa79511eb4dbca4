WITH items AS (SELECT invoice_no, stock_code, count(*) OVER (PARTITION BY stock_code) AS baskets FROM mart_order_items)
SELECT a.stock_code AS code_a, b.stock_code AS code_b, count(*) AS together,
       a.baskets AS baskets_a, b.baskets AS baskets_b,
       count(*) / a.baskets AS confidence_ab,
       count(*) / b.baskets AS confidence_ba,
       count(*) * (SELECT count(DISTINCT invoice_no) FROM mart_order_items) / (a.baskets * b.baskets) AS lift
FROM items a
JOIN items b ON b.invoice_no = a.invoice_no AND b.stock_code > a.stock_code
GROUP BY code_a, code_b, baskets_a, baskets_b
HAVING together >= 5
