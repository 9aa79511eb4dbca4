WITH both_ways AS (
    SELECT delivered_on, invoice_date AS text,
           ${time_of_line} AS day_first,
           regexp_replace(invoice_date, '^([0-9]+)/([0-9]+)/', '\2/\1/') AS exchanged
    FROM invoice_lines
),
readings AS (
    SELECT delivered_on, day_first,
           ${time_of_line} AS month_first,
           coalesce(regexp_matches(text, '^[0-9]{4}-[0-9]{2}-[0-9]{2}'), false) AS iso
    FROM (SELECT *, exchanged AS invoice_date FROM both_ways)
)
SELECT delivered_on,
       count(*) AS line_count,
       count(day_first) FILTER (month_first IS NULL) AS day_first_only,
       count(month_first) FILTER (day_first IS NULL) AS month_first_only,
       count(*) FILTER (day_first <> month_first) AS ambiguous,
       count(*) FILTER (day_first = month_first) AS same_either_way,
       count(*) FILTER (iso) AS iso_like,
       count(*) FILTER (day_first IS NULL AND month_first IS NULL AND NOT iso) AS unreadable
FROM readings
GROUP BY delivered_on
