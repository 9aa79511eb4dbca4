WITH gaps AS (
    SELECT *, (order_day - lag(order_day) OVER (PARTITION BY customer_id ORDER BY order_day))::INTEGER AS gap
    FROM (SELECT DISTINCT customer_id, invoice_date::DATE AS order_day FROM mart_orders)
    WHERE customer_id IS NOT NULL AND order_day IS NOT NULL
)
SELECT customer_id, count(*) AS order_days, max(order_day) AS last_order_day,
       list(gap ORDER BY gap NULLS LAST)[(count(gap) + 1) // 2] AS median_gap_days,
       max(gap) AS max_gap_days,
       (SELECT max(invoice_date) FROM mart_orders)::DATE - max(order_day) > max(gap) AS overdue
FROM gaps
GROUP BY customer_id
HAVING order_days >= 2
