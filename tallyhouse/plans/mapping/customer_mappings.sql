SELECT target_column, source_column, transformation_rule AS rule FROM column_mappings
WHERE table_name = 'customer_master' AND is_active
  AND target_column IN ('customer_id', 'customer_name', 'birth_date', 'country_code',
      'credit_limit')
  AND (rule IS NULL OR rule IN (
      'UPPER(source_column)', 'TRIM(source_column)', 'TO_DATE(source_column, ''YYYY-MM-DD'')'
  ))
QUALIFY mapping_id = max(mapping_id) OVER (PARTITION BY target_column)
