-- uses: customer_values
SELECT DISTINCT file_id, line_no,
       if(check_name = 'malformed_line', NULL, target_column) AS target_column, check_name,
       if(check_name = 'malformed_line', NULL, raw_value) AS raw_value
FROM customer_values WHERE check_name IS NOT NULL
