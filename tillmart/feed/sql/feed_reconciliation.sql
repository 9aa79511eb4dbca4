WITH differences AS (
    SELECT invoice_no,
           count(*) FILTER (mart.stock_code IS NULL) AS feed_only,
           count(*) FILTER (feed.stock_code IS NULL) AS mart_only,
           count(*) FILTER (feed.stock_code = mart.stock_code AND feed.quantity IS DISTINCT FROM mart.quantity) AS unequal
    FROM (${model_order_items}) feed
    FULL JOIN mart_order_items mart USING (invoice_no, stock_code)
    GROUP BY invoice_no
),
compared AS (
    SELECT feed.invoice_no,
           mart.invoice_no IS NOT NULL AS loaded,
           loaded AND (feed.customer_id IS DISTINCT FROM mart.customer_id
                       OR feed.invoice_date IS DISTINCT FROM mart.invoice_date) AS header_differs,
           coalesce(feed_only, 0) AS only_in_feed,
           coalesce(mart_only, 0) AS only_in_mart,
           coalesce(unequal, 0) AS quantity_differs
    FROM (${model_orders}) feed
    LEFT JOIN mart_orders mart ON mart.invoice_no = feed.invoice_no
    LEFT JOIN differences ON differences.invoice_no = feed.invoice_no
)
SELECT invoice_no,
       CASE WHEN NOT loaded THEN 'not_loaded'
            WHEN NOT header_differs AND only_in_feed = 0 AND only_in_mart = 0 AND quantity_differs = 0 THEN 'equal'
            ELSE 'different' END AS status,
       header_differs, only_in_feed, only_in_mart, quantity_differs
FROM compared
