SELECT customer_id, country
FROM (${outcomes_by_mark})
WHERE table_name = 'customers' AND outcome = 'inserted'
