-- uses: judged_order_files
SELECT * FROM orders_csv_staging JOIN judged_order_files USING (file_id) WHERE order_id IS NOT NULL
