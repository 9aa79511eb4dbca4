-- An expression: invoice_date read day first, or null.
CASE WHEN regexp_full_match(invoice_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}')
      AND NOT contains(invoice_date, '/0000 ')
     THEN try_strptime(invoice_date, '%d/%m/%Y %H:%M') END
