WITH calendar AS (
    SELECT unnest(generate_series(min(delivered_on), max(delivered_on), INTERVAL 1 DAY))::DATE AS delivered_on
    FROM invoice_lines
),
days AS (
    SELECT delivered_on, count(line_id) AS line_count, count(DISTINCT invoice_no) AS invoice_count,
           line_count - count(DISTINCT (invoice_no, stock_code, description, quantity, invoice_date, unit_price,
                                        customer_id, country)) FILTER (line_id IS NOT NULL) AS repeated_lines
    FROM calendar LEFT JOIN invoice_lines USING (delivered_on)
    GROUP BY delivered_on
),
usual AS (
    SELECT *, median(line_count) OVER weeks AS usual_lines, median(invoice_count) OVER weeks AS usual_invoices,
           coalesce(median(repeated_lines / nullif(line_count, 0)) OVER weeks, 0) AS usual_repeats
    FROM days
    WINDOW weeks AS (PARTITION BY dayofweek(delivered_on) ORDER BY delivered_on ROWS BETWEEN 8 PRECEDING AND 1 PRECEDING)
),
gaps AS (
    SELECT *,
           sqrt(line_count) - sqrt(usual_lines * coalesce(
               median(nullif(line_count, 0) / nullif(usual_lines, 0)) OVER last_days, 1)) AS line_gap,
           sqrt(invoice_count) - sqrt(usual_invoices * coalesce(
               median(nullif(invoice_count, 0) / nullif(usual_invoices, 0)) OVER last_days, 1)) AS invoice_gap
    FROM usual
    WINDOW last_days AS (ORDER BY delivered_on ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
),
deviations AS (
    SELECT *,
           line_gap / greatest(0.5, 1.4826 * coalesce(
               median(if(usual_lines > 0, abs(line_gap), NULL)) OVER weeks, abs(line_gap))) AS line_z,
           invoice_gap / greatest(0.5, 1.4826 * coalesce(
               median(if(usual_invoices > 0, abs(invoice_gap), NULL)) OVER weeks, abs(invoice_gap))) AS invoice_z
    FROM gaps
    WINDOW weeks AS (ORDER BY delivered_on ROWS BETWEEN 56 PRECEDING AND 1 PRECEDING)
)
SELECT delivered_on, line_count, usual_lines, invoice_count, usual_invoices, repeated_lines,
       CASE WHEN line_count = 0 THEN if(usual_lines > 0, 'missing', 'normal')
            WHEN 1 - repeated_lines / line_count <= 0.6::DOUBLE * (1 - usual_repeats) THEN 'doubled'
            WHEN least(line_z, invoice_z) < -2.75 THEN 'low'
            WHEN greatest(line_z, invoice_z) > 4 THEN 'high'
            ELSE 'normal' END AS status
FROM deviations
