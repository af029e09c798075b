-- The customer mappings in force in runs 1 to 3 of the reload, and as 0 under the proposal.
WITH changed AS (
    SELECT version, mapping_id, target_column,
           CASE WHEN version = 3 AND target_column = 'customer_name' THEN 'FULL_NM'
                WHEN version = 3 AND target_column = 'country_code' THEN 'country'
                ELSE source_column END AS source_column,
           CASE WHEN version = 0 AND target_column = 'customer_name' THEN 'TRIM(source_column)'
                WHEN version = 0 AND target_column = 'country_code' THEN 'UPPER(source_column)'
                ELSE transformation_rule END AS rule
    FROM column_mappings, range(4) AS versions(version)
    WHERE table_name = 'customer_master' AND is_active
      AND (target_column IN ('customer_id', 'customer_name', 'country_code', 'credit_limit')
           OR target_column = 'birth_date' AND version = 1)
)
SELECT * FROM changed
WHERE rule IS NULL OR rule IN (
    'UPPER(source_column)', 'TRIM(source_column)', 'TO_DATE(source_column, ''YYYY-MM-DD'')'
)
QUALIFY mapping_id = max(mapping_id) OVER (PARTITION BY version, target_column)
