WITH marked AS (
    SELECT *, [table_name, source_column, target_column] AS route,
           route = ['customer_master', 'cntry', 'country_code']
               AND transformation_rule IS DISTINCT FROM 'UPPER(source_column)' AS gets_rule,
           route = ['customer_master', 'full_nm', 'customer_name']
               AND is_active IS NOT FALSE AS goes_off
    FROM column_mappings
)
SELECT * EXCLUDE (route, gets_rule, goes_off) REPLACE (
    if(gets_rule, 'UPPER(source_column)', transformation_rule) AS transformation_rule,
    if(goes_off, false, is_active) AS is_active,
    if(gets_rule OR goes_off, TIMESTAMP '2025-02-01', modified_date) AS modified_date
)
FROM marked
UNION ALL
SELECT coalesce(max(mapping_id), 0) + 1, 'customer_master', 'channel', 'sales_channel', 'varchar',
       'varchar', NULL, true, TIMESTAMP '2025-02-01', TIMESTAMP '2025-02-01'
FROM marked HAVING count(*) FILTER (route = ['customer_master', 'channel', 'sales_channel']) = 0
