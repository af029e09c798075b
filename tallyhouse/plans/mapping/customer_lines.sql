-- uses: customer_files
-- uses: split_feed_lines
-- Every line with the names and texts of its columns.
WITH objects AS (
    SELECT *, if(json_valid(line_text), line_text, 'null')::json AS object
    FROM feed_lines JOIN customer_files USING (file_id) WHERE file_format = 'json'
)
SELECT file_id, line_no, false AS is_header, json_keys(object) AS names, object ->> '$.*' AS texts,
       json_type(object) = 'OBJECT' AND list_has_all(['VARCHAR', 'NULL'], json_type(object, '$.*'))
           AS well_formed
FROM objects
UNION ALL
SELECT l.file_id, l.line_no, l.line_no = 1, header.f, l.f, len(l.f) = len(header.f)
FROM split_feed_lines l
JOIN customer_files USING (file_id)
LEFT JOIN split_feed_lines header ON header.file_id = l.file_id AND header.line_no = 1
WHERE file_format = 'csv'
