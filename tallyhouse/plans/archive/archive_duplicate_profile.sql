-- uses: option_sets
-- uses: future_sets
WITH both_sets AS (
    SELECT 'option' AS archive_name, reporting_firm_id::varchar AS firm, report_date, copies
    FROM option_sets
    UNION ALL
    SELECT 'future', reporting_firm_id, report_date, copies FROM future_sets
)
SELECT archive_name, firm AS reporting_firm_id,
       date_trunc('month', report_date)::date AS month_start,
       sum(copies)::bigint AS total_rows, sum(copies - 1)::bigint AS surplus_rows,
       count(*) FILTER (copies > 1) AS duplicate_sets, max(copies) AS largest_set
FROM both_sets GROUP BY ALL
