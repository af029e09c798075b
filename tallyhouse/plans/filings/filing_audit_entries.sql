-- uses: checked_filings
-- The fixed columns of the file audit; its ids may be any that are unique.
WITH audited AS (
    SELECT *, 'SDR' AS data_stream, filer || '_' || asset_class AS sub_data_stream,
           if(fault IS NULL, good_lines, NULL) AS loaded
    FROM checked_filings WHERE name_ok
)
SELECT file_id, 'parent' AS entry,
       bucket_name || '/' || regexp_replace(object_key, '/[^/]*$', '') AS file_path, file_name,
       data_stream, sub_data_stream, 'STAGE' AS process_step,
       NULL AS expected_record_count, NULL AS actual_record_count
FROM audited
UNION ALL
SELECT file_id, 'child', 's3://staging/sdros', replace(upper(file_name), '.ZIP', '.GZ'),
       data_stream, sub_data_stream, if(fault IS NULL, 'DATAMART', 'STAGE'), loaded, loaded
FROM audited
