SELECT count(*) AS orphan_items_orders
FROM staged_order_items
ANTI JOIN staged_orders USING (invoice_no)
