-- uses: checked_filings
SELECT f.file_id, coalesce(f.fault, if(f.recency = 1, 'current', 'superseded')) AS outcome,
       f.layout,
       f.data_lines, f.good_lines, f.bad_lines, if(f.recency = 1, f.good_lines, 0) AS mart_rows,
       if(f.recency > 1, latest.file_id, NULL) AS replaced_by
FROM checked_filings f
LEFT JOIN (FROM checked_filings WHERE recency = 1) latest USING (asset_class, filer, file_date)
