-- uses: checked_filings
-- uses: checked_lines
SELECT file_id, line_no, asset_class, filer, file_date, arrived_at, layout, recency, f,
       md5(upper(concat(
           trim(f[138], ' '), trim(f[133], ' '), trim(f[132], ' '),
           trim(f[18], ' '), trim(f[19], ' '), trim(f[139], ' ')
       ))) AS record_key
FROM checked_lines JOIN checked_filings USING (file_id)
WHERE is_good AND fault IS NULL
