-- The mean is taken in whole cents, since avg of a decimal is a float here.
SELECT month_start,
       ((sign(cents) * ((2 * abs(cents) + valued) // (2 * valued)))::DECIMAL(20, 0) * 0.01)::DECIMAL(18, 2)
           AS avg_order_value,
       revenue, orders_in_month
FROM (
    SELECT month_start, (sum(amount) * 100)::HUGEINT AS cents, nullif(count(amount), 0) AS valued,
           sum(amount)::DECIMAL(18, 2) AS revenue, count(*) AS orders_in_month
    FROM (${order_values})
    GROUP BY month_start
)
