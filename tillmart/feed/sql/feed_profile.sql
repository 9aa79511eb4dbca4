WITH texts AS (SELECT COLUMNS(* EXCLUDE (line_id, delivered_on))::VARCHAR FROM invoice_lines),
cells AS (FROM texts UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(*)))),
names AS (
    SELECT unnest(['invoice_no', 'stock_code', 'description', 'quantity',
                   'invoice_date', 'unit_price', 'customer_id', 'country']) AS column_name
)
SELECT column_name,
       count(name) AS row_count,
       count(name) - count(value) AS null_count,
       count(*) FILTER (regexp_full_match(value, ' *')) AS blank_count,
       count(DISTINCT value) AS distinct_count,
       max(length(value))::INTEGER AS max_length
FROM names
LEFT JOIN cells ON name = column_name
GROUP BY column_name
