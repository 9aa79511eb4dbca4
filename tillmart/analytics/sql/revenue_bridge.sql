WITH active AS (
    SELECT customer_id, month_start, coalesce(sum(amount), 0) AS later
    FROM (${order_values})
    WHERE customer_id IS NOT NULL
    GROUP BY ALL
),
shifted AS (
    SELECT customer_id, (month_start + INTERVAL 1 MONTH)::DATE AS month_start, later AS earlier FROM active
),
compared AS (
    SELECT *, month_start = min(month_start) OVER (PARTITION BY customer_id) AS is_first
    FROM active FULL JOIN shifted USING (customer_id, month_start)
)
SELECT month_start,
       coalesce(sum(earlier), 0)::DECIMAL(18, 2) AS previous_revenue,
       coalesce(sum(later) FILTER (is_first), 0)::DECIMAL(18, 2) AS "new",
       coalesce(sum(later) FILTER (earlier IS NULL AND NOT is_first), 0)::DECIMAL(18, 2) AS "returning",
       coalesce(sum(later - earlier) FILTER (later > earlier), 0)::DECIMAL(18, 2) AS grown,
       coalesce(sum(later - earlier) FILTER (later < earlier), 0)::DECIMAL(18, 2) AS shrunk,
       coalesce(-sum(earlier) FILTER (later IS NULL), 0)::DECIMAL(18, 2) AS lapsed,
       coalesce(sum(later), 0)::DECIMAL(18, 2) AS revenue
FROM compared
WHERE month_start <= (SELECT max(invoice_date) FROM mart_orders)
GROUP BY month_start
