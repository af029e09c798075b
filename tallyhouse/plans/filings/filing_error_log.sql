-- uses: checked_filings
-- uses: unfit_fields
SELECT l.file_id, l.line_no - 1 AS line_number, column_name, file_name, column_type, raw_value,
       CASE WHEN field_count < layout THEN 'too_few_fields'
            WHEN field_count > layout THEN 'too_many_fields'
            ELSE 'invalid_value' END AS reason
FROM checked_lines l
JOIN checked_filings USING (file_id)
LEFT JOIN unfit_fields u ON u.file_id = l.file_id AND u.line_no = l.line_no AND field_count = layout
WHERE NOT is_good AND bad_lines IS NOT NULL
