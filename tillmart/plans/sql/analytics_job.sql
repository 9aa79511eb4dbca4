WITH totals (report, row_count, total) AS (
    SELECT 'row_counts', count(*), sum(row_count)::DECIMAL(28, 2) FROM (${row_counts})
    UNION ALL SELECT 'top_products_qty', count(*), sum(total_qty)::DECIMAL(28, 2) FROM (${top_products_qty})
    UNION ALL SELECT 'revenue_by_country', count(*), sum(revenue)::DECIMAL(28, 2) FROM (${revenue_by_country})
    UNION ALL SELECT 'top_customers_revenue', count(*), sum(revenue)::DECIMAL(28, 2) FROM (${top_customers_revenue})
    UNION ALL SELECT 'monthly_revenue', count(*), sum(revenue)::DECIMAL(28, 2) FROM (${monthly_revenue})
    UNION ALL SELECT 'monthly_orders', count(*), sum(orders_count)::DECIMAL(28, 2) FROM (${monthly_orders})
    UNION ALL SELECT 'monthly_aov', count(*), sum(avg_order_value)::DECIMAL(28, 2) FROM (${monthly_aov})
    UNION ALL SELECT 'top3_products_per_country', count(*), sum(revenue)::DECIMAL(28, 2) FROM (${top3_products_per_country})
    UNION ALL SELECT 'customers_most_orders', count(*), sum(orders_count)::DECIMAL(28, 2) FROM (${customers_most_orders})
)
SELECT report, row_count, coalesce(total, 0) AS control_total FROM totals
