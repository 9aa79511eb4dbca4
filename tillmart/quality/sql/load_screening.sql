SELECT * EXCLUDE (row_key) FROM (${screened_rows}) WHERE reason IS NOT NULL
