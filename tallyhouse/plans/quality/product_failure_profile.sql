-- uses: judged_products
WITH monthly AS (
    SELECT submitter_id, date_trunc('month', file_date)::date AS month_start, audit_id, missing,
           invalid, count(*) OVER (PARTITION BY submitter_id, month_start) AS all_rows
    FROM judged_products
), failures AS (
    SELECT *, 'mandatory' AS rule_name, unnest(missing) AS column_name FROM monthly
    UNION ALL
    SELECT *, 'allowed_values', unnest(invalid) FROM monthly
)
SELECT submitter_id, month_start, rule_name, column_name, count(*) AS failing_rows,
       count(DISTINCT audit_id) AS failing_files, count(*) / max(all_rows) AS failure_rate
FROM failures GROUP BY ALL
