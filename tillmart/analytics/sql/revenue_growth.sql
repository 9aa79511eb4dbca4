WITH monthly AS (
    SELECT country, month_start, coalesce(sum(revenue), 0)::DECIMAL(18, 2) AS revenue
    FROM (${sales_fact_table})
    WHERE invoice_date IS NOT NULL
    GROUP BY country, month_start
)
SELECT this.*,
       (this.revenue - max(other.revenue) FILTER (other.month_start = this.month_start - INTERVAL 1 MONTH))
           ::DECIMAL(18, 2) AS month_change,
       (this.revenue - max(other.revenue) FILTER (other.month_start = this.month_start - INTERVAL 1 YEAR))
           ::DECIMAL(18, 2) AS year_change,
       (sum(other.revenue) FILTER (year(other.month_start) = year(this.month_start)))::DECIMAL(18, 2) AS year_to_date
FROM monthly this
JOIN monthly other ON other.country IS NOT DISTINCT FROM this.country AND other.month_start <= this.month_start
GROUP BY this.country, this.month_start, this.revenue
