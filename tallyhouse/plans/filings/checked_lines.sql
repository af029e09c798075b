-- uses: split_filing_lines
-- uses: unfit_fields
SELECT l.*, len(l.f) AS field_count,
       field_count = len(header.f) AND NOT EXISTS (
           FROM unfit_fields u WHERE u.file_id = l.file_id AND u.line_no = l.line_no
       ) AS is_good
FROM split_filing_lines l
LEFT JOIN split_filing_lines header ON header.file_id = l.file_id AND header.line_no = 1
WHERE l.line_no > 1
