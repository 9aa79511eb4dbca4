WITH fit AS (SELECT *, (${high_water_mark}) AS mark FROM (${screened_rows}) WHERE reason IS NULL)
SELECT invoice_no, customer_id, invoice_date,
       CASE WHEN invoice_date < mark THEN 'late' WHEN invoice_date = mark THEN 'tied' ELSE 'undated' END AS reason,
       (SELECT count(*) FROM fit item
        WHERE item.table_name = 'order_items' AND item.invoice_no = missed.invoice_no) AS stranded_items
FROM fit missed
WHERE table_name = 'orders' AND (invoice_date > mark) IS NOT TRUE
  AND invoice_no NOT IN (SELECT invoice_no FROM mart_orders)
