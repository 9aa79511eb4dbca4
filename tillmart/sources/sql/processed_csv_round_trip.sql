SELECT * REPLACE (nullif(invoice_no, '') AS invoice_no, nullif(stock_code, '') AS stock_code,
                  nullif(country, '') AS country, nullif(description, '') AS description)
FROM (${staged_rows})
