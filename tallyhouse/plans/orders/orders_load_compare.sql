-- uses: merged_orders
WITH latest_sent AS (
    SELECT * FROM order_versions
    QUALIFY row_number() OVER (
        PARTITION BY order_id ORDER BY arrived_at DESC, file_id DESC, line_no DESC
    ) = 1
)
SELECT order_id, if(t.file_id IS NULL, 'missing', 'changed') AS difference,
       if(t.file_id IS NULL, NULL, concat_ws(',',
           if(s.customer_id IS DISTINCT FROM t.customer_id, 'customer_id', NULL),
           if(s.order_date IS DISTINCT FROM t.order_date, 'order_date', NULL),
           if(s.total_amount IS DISTINCT FROM t.total_amount, 'total_amount', NULL)
       )) AS differing_columns,
       s.file_id AS source_file_id, s.total_amount AS source_amount, t.total_amount AS target_amount
FROM latest_sent s LEFT JOIN merged_orders t USING (order_id)
WHERE differing_columns IS DISTINCT FROM ''
