-- uses: merged_orders
SELECT * EXCLUDE (file_id) FROM merged_orders
