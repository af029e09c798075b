-- uses: order_versions
WITH applied AS (
    SELECT file_id, concat(customer_id, '/', order_date, '/', total_amount) AS sent,
           lag(sent) OVER (PARTITION BY order_id ORDER BY arrived_at, file_id) AS held
    FROM order_versions WHERE outcome = 'merged'
), counts AS (
    SELECT file_id, keyless_lines AS null_keys, count(sent) FILTER (held IS NULL) AS inserted,
           count(*) FILTER (sent <> held) AS updated, count(*) FILTER (sent = held) AS unchanged
    FROM judged_order_files LEFT JOIN applied USING (file_id) WHERE outcome = 'merged' GROUP BY ALL
)
SELECT file_id, outcome, data_lines, null_keys, inserted, updated, unchanged
FROM judged_order_files LEFT JOIN counts USING (file_id)
