WITH changes AS (
    SELECT *, country IS DISTINCT FROM lag(country) OVER product AS changed
    FROM (${clean_lines})
    WHERE country IS NOT NULL
    WINDOW product AS (PARTITION BY customer_id ORDER BY invoice_date, line_id)
),
numbered AS (
    SELECT *, count(*) FILTER (changed) OVER (PARTITION BY customer_id ORDER BY invoice_date, line_id) AS version_no
    FROM changes
)
SELECT customer_id, version_no, country,
       min(invoice_date) AS valid_from,
       lead(min(invoice_date)) OVER (PARTITION BY customer_id ORDER BY version_no) AS valid_to,
       count(*) AS line_count
FROM numbered
GROUP BY customer_id, version_no, country
