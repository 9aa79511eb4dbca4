WITH reread AS (
    SELECT line_id, reason AS old_reason,
           CASE WHEN regexp_full_match(invoice_date,
                    '[0-9]{1,2}(/[0-9]{1,2}/|-[0-9]{1,2}-|\.[0-9]{1,2}\.)[0-9]{4}( [0-9]{1,2}(:[0-5][0-9]){1,2})?')
                 AND NOT regexp_matches(invoice_date, '[/.-]0000')
                THEN try_strptime(translate(invoice_date, '-.', '//'),
                                  ['%d/%m/%Y %H:%M:%S', '%d/%m/%Y %H:%M', '%d/%m/%Y']) END AS invoice_date
    FROM (${rejected_lines})
)
SELECT reread.*,
       CASE WHEN customer_id IS NULL THEN 'no_customer'
            WHEN reread.invoice_date IS NULL THEN 'bad_date'
            WHEN invoice_no IS NULL THEN 'no_invoice'
            WHEN starts_with(invoice_no, 'C') THEN 'cancelled'
            WHEN coalesce(quantity, 0) <= 0 THEN 'bad_quantity'
            WHEN coalesce(unit_price, 0) <= 0 THEN 'bad_price'
            ELSE 'released' END AS outcome
FROM reread
JOIN (${typed_lines}) typed USING (line_id)
