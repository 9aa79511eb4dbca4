SELECT line.delivered_on, count(*) AS line_count,
       count(*) FILTER (reason IS NULL) AS clean_count,
       count(*) FILTER (reason = 'no_customer') AS no_customer,
       count(*) FILTER (reason = 'bad_date') AS bad_date,
       count(*) FILTER (reason = 'no_invoice') AS no_invoice,
       count(*) FILTER (reason = 'cancelled') AS cancelled,
       count(*) FILTER (reason = 'bad_quantity') AS bad_quantity,
       count(*) FILTER (reason = 'bad_price') AS bad_price
FROM invoice_lines line
LEFT JOIN (${rejected_lines}) USING (line_id)
GROUP BY ALL
