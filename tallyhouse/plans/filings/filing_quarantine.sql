-- uses: checked_filings
SELECT file_id, line_no - 1 AS line_number,
       coalesce(fault, if(field_count = layout, 'invalid_value', 'field_count')) AS reason,
       line_text
FROM checked_lines JOIN checked_filings USING (file_id)
WHERE fault IS NOT NULL OR NOT is_good
