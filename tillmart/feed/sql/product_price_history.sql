WITH changes AS (
    SELECT *, unit_price IS DISTINCT FROM lag(unit_price) OVER product AS changed
    FROM (${clean_lines})
    WHERE stock_code IS NOT NULL
    WINDOW product AS (PARTITION BY stock_code ORDER BY invoice_date, line_id)
),
numbered AS (
    SELECT *, count(*) FILTER (changed) OVER (PARTITION BY stock_code ORDER BY invoice_date, line_id) AS version_no
    FROM changes
)
SELECT stock_code, version_no, unit_price,
       min(invoice_date) AS valid_from,
       lead(min(invoice_date)) OVER (PARTITION BY stock_code ORDER BY version_no) AS valid_to,
       count(*) AS line_count
FROM numbered
GROUP BY stock_code, version_no, unit_price
