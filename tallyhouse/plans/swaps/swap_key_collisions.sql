-- uses: mart_lines
SELECT file_date, record_key, count(*) AS mart_rows, count(DISTINCT file_id) AS slices,
       list(DISTINCT filer ORDER BY filer) AS filers
FROM mart_lines GROUP BY ALL HAVING count(*) > 1
