WITH objects AS (
    SELECT *, count(*) OVER (PARTITION BY object_key) AS arrivals FROM landing_files
    WHERE bucket_name = 'secure-drop' AND object_key LIKE 'inbound/%.pgp'
    QUALIFY row_number() OVER (PARTITION BY object_key ORDER BY arrived_at DESC, file_id DESC) = 1
)
SELECT object_key, regexp_replace(object_key, '/[^/]*$', '') AS folder,
       split_part(object_key, '/', -1) AS file_name,
       regexp_replace(file_name, '\.pgp$', '') AS output_name, size_bytes, arrived_at, arrivals
FROM objects WHERE size_bytes > 0
