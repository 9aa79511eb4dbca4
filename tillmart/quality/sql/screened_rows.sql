SELECT *,
       CASE WHEN list_count(row_key) < len(row_key) THEN 'null_key'
            WHEN count(*) OVER (PARTITION BY table_name, row_key) > 1 THEN 'key_conflict'
            WHEN length(invoice_no) > 50 OR length(stock_code) > 50
              OR length(country) > 100 OR length(description) > 255 THEN 'too_long' END AS reason
FROM (SELECT DISTINCT *, ${key_of_row} AS row_key FROM (${staged_rows}))
