-- uses: orders_csv_staging
SELECT file_id, arrived_at,
       CASE WHEN count(problem) > 0 THEN 'malformed'
            WHEN count(order_id) > count(DISTINCT order_id) THEN 'duplicate_key'
            ELSE 'merged' END AS outcome,
       count(line_no) AS data_lines, count(line_no) - count(order_id) AS keyless_lines
FROM order_files LEFT JOIN orders_csv_staging USING (file_id) GROUP BY ALL
