SELECT 'staged' AS layer, * FROM (${staged_audit})
UNION ALL
SELECT 'mart', * FROM (
    WITH staged_customers AS (FROM mart_customers),
    staged_products AS (FROM mart_products),
    staged_orders AS (FROM mart_orders),
    staged_order_items AS (FROM mart_order_items)
    FROM (${staged_audit})
)
