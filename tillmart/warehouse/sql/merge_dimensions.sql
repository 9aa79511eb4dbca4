SELECT table_name,
       coalesce(staged.customer_id, stored.customer_id) AS customer_id,
       coalesce(staged.stock_code, stored.stock_code) AS stock_code,
       coalesce(staged.country, stored.country) AS country,
       coalesce(staged.description, stored.description) AS description,
       coalesce(staged.unit_price, stored.unit_price) AS unit_price,
       CASE WHEN stored.row_key IS NULL THEN 'inserted'
            WHEN coalesce(staged.country, stored.country) IS DISTINCT FROM stored.country
              OR coalesce(staged.description, stored.description) IS DISTINCT FROM stored.description
              OR coalesce(staged.unit_price, stored.unit_price) IS DISTINCT FROM stored.unit_price THEN 'updated'
            ELSE 'unchanged' END AS action
FROM (FROM (${screened_rows}) WHERE reason IS NULL) staged
FULL JOIN (SELECT *, ${key_of_row} AS row_key FROM (${mart_rows})) AS stored USING (table_name, row_key)
WHERE table_name IN ('customers', 'products')
