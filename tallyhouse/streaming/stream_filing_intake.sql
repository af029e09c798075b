-- uses: checked_filings
SELECT file_id, file_name, coalesce(fault, 'loadable') AS outcome, data_lines,
       if(fault IS NULL, bad_lines, NULL) AS bad_lines
FROM checked_filings
