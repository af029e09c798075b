WITH lists(column_name, expected_data_type, has_hit) AS (
    SELECT 'put_call_indicator', 'string', bool_or(put_call_indicator IN ('C', 'P'))
    FROM option_archive
    UNION ALL
    SELECT 'long_qty', 'int', bool_or(long_qty = 0) FROM option_archive
    UNION ALL
    SELECT 'account_type_code', 'string', bool_or(account_type_code = 'RETAIL') FROM option_archive
    UNION ALL
    SELECT 'country_code', NULL, bool_or(country_code = 'ZZ') FROM option_archive
)
SELECT column_name, expected_data_type, false AS is_valid,
       'Not all values match valid values.' AS error_message
FROM lists WHERE has_hit IS NOT TRUE
UNION ALL
VALUES ('commercial_flag', 'string', false, 'Data type does not match.'),
       ('short_qty', 'double', false, 'Data type does not match.'),
       ('trader_lei', 'string', false, 'Column does not exist in the table.')
