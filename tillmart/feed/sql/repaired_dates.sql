WITH both_ways AS (
    SELECT line_id, delivered_on, invoice_date AS original_date,
           ${time_of_line} AS day_first,
           regexp_replace(invoice_date, '^([0-9]+)/([0-9]+)/', '\2/\1/') AS exchanged
    FROM invoice_lines
),
readings AS (
    SELECT *,
           ${time_of_line} AS month_first,
           CASE WHEN regexp_full_match(original_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T]([01][0-9]|2[0-3])(:[0-9]{2}){1,2}')
                 AND NOT starts_with(original_date, '0000')
                THEN TRY_CAST(original_date AS TIMESTAMP) END AS iso,
           if(delivered_on >= day_first::DATE, delivered_on - day_first::DATE, 1e9) AS day_first_delay,
           if(delivered_on >= month_first::DATE, delivered_on - month_first::DATE, 1e9) AS month_first_delay
    FROM (SELECT *, exchanged AS invoice_date FROM both_ways)
)
SELECT line_id, delivered_on,
       if(iso IS NULL, 'month_first', 'iso') AS date_written,
       original_date,
       strftime(coalesce(iso, month_first), '%d/%m/%Y %H:%M') AS invoice_date
FROM readings
QUALIFY iso IS NOT NULL
     OR month_first_delay < day_first_delay
        AND (day_first_delay > 60
             OR sum(4 * (month_first_delay < day_first_delay)::INT - (day_first_delay < month_first_delay)::INT)
                    OVER (PARTITION BY delivered_on) >= 0)
