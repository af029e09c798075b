-- uses: checked_filings
-- uses: judged_order_files
-- uses: stream_mapped_load
WITH outcomes AS (
    SELECT file_id, 'filings' AS feed, fault IS NOT NULL AS refused, data_lines AS lines,
           good_lines AS good
    FROM checked_filings
    UNION ALL
    SELECT file_id, 'orders', outcome <> 'merged', data_lines, data_lines - keyless_lines
    FROM judged_order_files
    UNION ALL
    SELECT file_id, 'customer_master', outcome = 'refused',
           (SELECT count(*) FROM customer_lines l WHERE l.file_id = f.file_id AND NOT is_header),
           loaded_records
    FROM stream_mapped_load f
)
SELECT arrived_at::date AS arrival_date, feed, count(*) AS files,
       sum(size_bytes)::bigint AS size_bytes, count(*) FILTER (refused) AS refused_files,
       sum(lines)::bigint AS data_lines, sum(if(refused, 0, good))::bigint AS loaded_lines,
       (data_lines - loaded_lines) / nullif(data_lines, 0) AS error_rate
FROM outcomes JOIN landing_files USING (file_id) GROUP BY 1, 2
