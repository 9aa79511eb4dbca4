WITH arrivals AS (
    SELECT delivered_on, invoice_date
    FROM (${clean_lines})
    QUALIFY row_number() OVER (PARTITION BY invoice_no ORDER BY delivered_on, invoice_date) = 1
),
marks AS (
    SELECT delivered_on,
           coalesce((SELECT max(invoice_date) FROM arrivals earlier WHERE earlier.delivered_on < days.delivered_on),
                    TIMESTAMP '1900-01-01') AS mark
    FROM (SELECT DISTINCT delivered_on FROM arrivals) AS days
)
SELECT delivered_on, mark,
       count(*) AS new_invoices,
       count(*) FILTER (invoice_date < mark) AS late_invoices,
       count(*) FILTER (invoice_date = mark) AS tied_invoices,
       max(delivered_on - invoice_date::DATE)::INTEGER AS max_delay_days
FROM arrivals
JOIN marks USING (delivered_on)
GROUP BY delivered_on, mark
