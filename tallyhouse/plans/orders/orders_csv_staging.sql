-- uses: order_files
-- uses: split_feed_lines
WITH checked AS (
    SELECT file_id, line_no, CASE
        WHEN len(f) <> 4 THEN 'field_count'
        WHEN NOT regexp_full_match(f[1], '-?[0-9]+')
            OR f[1] IS NOT NULL AND try_cast(f[1] AS bigint) IS NULL
            THEN 'order_id'
        WHEN NOT regexp_full_match(f[2], '-?[0-9]+')
            OR f[2] IS NOT NULL AND try_cast(f[2] AS bigint) IS NULL
            THEN 'customer_id'
        WHEN length(f[3]) <> 10 OR try_cast(f[3] AS date)::varchar IS DISTINCT FROM f[3]
            THEN 'order_date'
        WHEN NOT regexp_full_match(f[4], '-?[0-9]{1,8}(\.[0-9]{1,2})?') THEN 'total_amount'
    END AS problem, if(problem IS NULL, f, NULL) AS fit
    FROM split_feed_lines JOIN order_files USING (file_id) WHERE line_no > 1
)
SELECT file_id, line_no, fit[1]::bigint AS order_id, fit[2]::bigint AS customer_id,
       fit[3]::date AS order_date, fit[4]::decimal(10, 2) AS total_amount, problem
FROM checked
