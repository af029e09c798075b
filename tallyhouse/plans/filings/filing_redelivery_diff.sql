-- uses: loaded_lines
WITH swaps AS (
    SELECT asset_class, filer, file_date, record_key, recency,
           [try_cast(amount AS decimal(28, 10)) FOR amount IN arg_max([f[37], f[148]], line_no)]
               AS amounts
    FROM loaded_lines GROUP BY asset_class, filer, file_date, record_key, recency
), changes AS (
    SELECT asset_class, filer, file_date,
           CASE WHEN earlier.amounts IS NULL THEN 'added'
                WHEN later.amounts IS NULL THEN 'removed'
                WHEN earlier.amounts IS DISTINCT FROM later.amounts THEN 'changed'
                ELSE 'unchanged' END AS change
    FROM (FROM swaps WHERE recency = 1) later
    FULL JOIN (FROM swaps WHERE recency = 2) earlier
        USING (asset_class, filer, file_date, record_key)
)
SELECT asset_class, filer, file_date, later.file_id, earlier.file_id AS previous_file_id,
       count(*) FILTER (change = 'added') AS added,
       count(*) FILTER (change = 'removed') AS removed,
       count(*) FILTER (change = 'changed') AS changed,
       count(*) FILTER (change = 'unchanged') AS unchanged
FROM (FROM checked_filings WHERE recency = 1) later
JOIN (FROM checked_filings WHERE recency = 2) earlier USING (asset_class, filer, file_date)
LEFT JOIN changes USING (asset_class, filer, file_date)
GROUP BY ALL
