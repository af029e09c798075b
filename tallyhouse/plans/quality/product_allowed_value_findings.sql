-- uses: judged_products
SELECT DISTINCT audit_id, report_id AS rpt_id, 2::smallint AS rule_id, submitter_id,
       file_date AS biz_dt,
       'The table contains records with invalid values for the specified columns. '
           || 'Invalid values found in columns -  [' || array_to_string(invalid, ']  [') || '] '
           AS message
FROM judged_products WHERE invalid <> []
