-- uses: judged_products
SELECT DISTINCT audit_id, report_id AS rpt_id, 1::smallint AS rule_id, submitter_id,
       file_date AS biz_dt,
       'The file contains records with values missing for Mandatory Columns. '
           || 'Missing values found in columns -  [' || array_to_string(missing, ']  [') || '] '
           AS message
FROM judged_products WHERE missing <> []
