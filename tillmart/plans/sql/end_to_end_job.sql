WITH staged_customers AS (${model_customers}),
staged_products AS (${model_products}),
staged_orders AS (${model_orders}),
staged_order_items AS (${model_order_items}),
inserted_rows AS (FROM (${outcomes_by_mark}) WHERE outcome = 'inserted')
FROM (WITH ${mart_with_inserted_rows} FROM (${revenue_by_country}))
