-- uses: checked_filings
WITH slices AS (
    SELECT *, file_date = '2024-11-28' OR asset_class = 'IR' AND file_date = '2024-12-02' AS purged
    FROM checked_filings WHERE recency = 1
)
SELECT asset_class, filer, file_date, good_lines AS rows_before,
       if(purged, 0, good_lines) AS rows_after, purged
FROM slices
