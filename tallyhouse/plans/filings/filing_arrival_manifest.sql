-- uses: filing_names
SELECT file_id, file_name, name_ok, asset_class, filer, file_dt,
       'SDROS_' || asset_class AS file_group,
       if(asset_class IN ('CO', 'CR', 'EQ', 'FX', 'IR'), 'os_' || lower(asset_class), NULL)
           AS target_table,
       if(name_ok, 's3://staging/sdros/' || replace(upper(file_name), '.ZIP', '.GZ'), NULL)
           AS processing_file,
       'sdros/' || filer || '/' || file_name AS archive_key
FROM filing_names
