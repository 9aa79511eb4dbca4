SELECT invoice_no, customer_id, invoice_date, (${high_water_mark}) AS mark
FROM (${outcomes_by_mark})
WHERE table_name = 'orders' AND outcome = 'inserted'
