SELECT file_id, if(object_key LIKE '%.json', 'json', 'csv') AS file_format FROM landing_files
WHERE starts_with(object_key, 'customer_master/') AND object_key NOT LIKE '%/'
