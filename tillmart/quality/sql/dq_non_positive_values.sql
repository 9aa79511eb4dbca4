SELECT (SELECT count(*) FILTER (quantity <= 0) FROM staged_order_items) AS non_positive_qty,
       (SELECT count(*) FILTER (unit_price <= 0) FROM staged_products) AS non_positive_price
