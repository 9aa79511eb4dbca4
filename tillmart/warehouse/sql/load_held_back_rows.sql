SELECT table_name, invoice_no, stock_code, customer_id, invoice_date, quantity
FROM (
    FROM (${load_by_key})
    EXCEPT SELECT * EXCLUDE (outcome) FROM (${outcomes_by_mark}) WHERE outcome = 'inserted'
)
