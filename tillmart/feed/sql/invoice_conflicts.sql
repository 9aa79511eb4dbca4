WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY invoice_no, stock_code, description, quantity,
                                              invoice_date, unit_price, customer_id, country) AS copy_no
    FROM (${clean_lines})
)
SELECT invoice_no,
       count(*) AS line_count,
       count(DISTINCT customer_id) AS customer_count,
       count(DISTINCT invoice_date) AS time_count,
       count(*) FILTER (copy_no > 1) AS repeated_lines,
       coalesce(sum(quantity) FILTER (copy_no > 1), 0)::BIGINT AS repeated_quantity
FROM numbered
GROUP BY invoice_no
HAVING customer_count > 1 OR time_count > 1 OR repeated_lines > 0
