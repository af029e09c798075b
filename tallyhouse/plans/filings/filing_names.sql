WITH named AS (
    SELECT *, split_part(object_key, '/', -1) AS file_name,
           regexp_extract(file_name, 'SDROS_([^_]*)_([^_]*)_([0-9]{8})', ['class', 'filer', 'day'])
               AS part
    FROM landing_files WHERE object_key LIKE 'filings/%' AND object_key NOT LIKE '%/'
)
SELECT * EXCLUDE (part), coalesce(part.day <> '', false) AS name_ok,
       if(name_ok, upper(part.class), NULL) AS asset_class,
       if(name_ok, upper(part.filer), NULL) AS filer,
       if(name_ok, part.day, NULL) AS file_dt,
       if(file_dt >= '0001', try_strptime(file_dt, '%Y%m%d')::date, NULL) AS file_date
FROM named
