-- uses: customer_lines
-- uses: customer_mappings
WITH present AS (
    SELECT DISTINCT file_id, unnest(names) AS name FROM customer_lines WHERE well_formed
), needed AS (
    SELECT DISTINCT source_column AS name FROM customer_mappings
), compared AS (
    SELECT *,
           ARRAY(SELECT name FROM needed
                 EXCEPT SELECT name FROM present p WHERE p.file_id = f.file_id) AS missing,
           ARRAY(SELECT name FROM present p WHERE p.file_id = f.file_id AND name <> ''
                 EXCEPT SELECT name FROM needed) AS unused
    FROM customer_files f
)
SELECT file_id, file_format, list_sort(missing) AS missing_columns,
       list_sort(unused) AS unused_columns, len(missing) = 0 AS can_load
FROM compared
