-- uses: orders_csv_staging
SELECT file_id, problem AS reason, NULL AS order_id, count(*) AS lines,
       min(line_no) AS first_line, max(line_no) AS last_line
FROM orders_csv_staging WHERE problem IS NOT NULL GROUP BY file_id, problem
UNION ALL
SELECT file_id, 'duplicate_key', order_id, count(*), min(line_no), max(line_no)
FROM orders_csv_staging WHERE order_id IS NOT NULL GROUP BY file_id, order_id HAVING count(*) > 1
