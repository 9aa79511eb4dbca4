WITH orders_by_cohort AS (
    SELECT customer_id, date_trunc('month', invoice_date)::DATE AS month_start,
           min(month_start) OVER (PARTITION BY customer_id) AS cohort_month
    FROM mart_orders
    WHERE customer_id IS NOT NULL AND invoice_date IS NOT NULL
)
SELECT cohort_month, date_diff('month', cohort_month, month_start)::INTEGER AS months_since,
       count(DISTINCT customer_id) AS active_customers, cohort_size,
       active_customers / cohort_size AS retention
FROM orders_by_cohort
JOIN (SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM orders_by_cohort GROUP BY ALL)
     USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size
