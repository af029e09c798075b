-- uses: order_versions
SELECT order_id, customer_id, order_date, total_amount, file_id
FROM order_versions WHERE outcome = 'merged'
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY arrived_at DESC, file_id DESC) = 1
