SELECT table_name, count(stored.table_name) AS row_count
FROM unnest(['customers', 'products', 'orders', 'order_items']) AS names (table_name)
LEFT JOIN (${mart_rows}) AS stored USING (table_name)
GROUP BY ALL
