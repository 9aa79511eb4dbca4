WITH counts AS (
    SELECT *,
           (SELECT count(*) FROM (${dq_dup_customers})) AS dup_customers,
           (SELECT count(*) FROM (${dq_dup_products})) AS dup_products,
           (SELECT count(*) FROM (${dq_dup_orders})) AS dup_orders,
           (SELECT count(*) FROM (${dq_dup_order_items})) AS dup_order_items
    FROM (${dq_null_keys})
    POSITIONAL JOIN (${dq_orphan_orders_customers})
    POSITIONAL JOIN (${dq_orphan_items_orders})
    POSITIONAL JOIN (${dq_orphan_items_products})
    POSITIONAL JOIN (${dq_non_positive_values})
)
SELECT *, violations = 0 AS passed FROM counts UNPIVOT (violations FOR check_name IN (COLUMNS(*)))
