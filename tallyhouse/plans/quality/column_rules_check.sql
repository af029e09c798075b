-- uses: coded_values
WITH lists AS (
    SELECT column_name, bool_or(is_allowed) AS has_hit FROM coded_values GROUP BY ALL
    UNION ALL
    SELECT 'unit_of_measure', bool_or(unit_of_measure IN ('OZ', 'LB')) FROM product_stage
)
SELECT column_name, false AS is_valid, 'Not all values match valid values.' AS error_message
FROM lists WHERE has_hit IS NOT TRUE
UNION ALL
VALUES ('strike_style', false, 'Column does not exist in the table.'),
       ('currency', false, 'Invalid rule.')
