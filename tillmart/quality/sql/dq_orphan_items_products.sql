SELECT count(*) AS orphan_items_products
FROM staged_order_items
ANTI JOIN staged_products USING (stock_code)
