SELECT date_trunc('month', invoice_date)::DATE AS month_start, stock_code,
       sum(sold::DECIMAL(19, 0) * unit_price)::DECIMAL(18, 2) AS gross_revenue,
       sum(returned::DECIMAL(19, 0) * unit_price)::DECIMAL(18, 2) AS cancelled_revenue,
       (gross_revenue - cancelled_revenue)::DECIMAL(18, 2) AS net_revenue
FROM (
    SELECT *, quantity AS sold, 0 AS returned FROM (${clean_lines})
    UNION ALL
    SELECT *, 0, -quantity::BIGINT FROM (${cancellation_lines})
)
GROUP BY month_start, stock_code
