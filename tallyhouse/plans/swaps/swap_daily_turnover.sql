-- uses: mart_lines
WITH slices AS (
    SELECT asset_class, filer, file_date,
           coalesce((SELECT list(DISTINCT record_key)
               FROM mart_lines m WHERE m.file_id = f.file_id), [])
               AS swaps
    FROM checked_filings f WHERE recency = 1
), paired AS (
    SELECT *, lag(file_date) OVER series AS previous_date,
           coalesce(lag(swaps) OVER series, []) AS previous
    FROM slices WINDOW series AS (PARTITION BY asset_class, filer ORDER BY file_date)
)
SELECT asset_class, filer, file_date, previous_date, len(swaps) AS open_swaps,
       len([swap FOR swap IN swaps IF NOT list_contains(previous, swap)]) AS new_swaps,
       len([swap FOR swap IN previous IF NOT list_contains(swaps, swap)]) AS ended_swaps,
       len(list_intersect(swaps, previous)) AS continued_swaps
FROM paired
