SELECT file_id, arrived_at FROM landing_files
WHERE object_key LIKE 'orders/%' AND object_key NOT LIKE '%/'
