-- uses: margin_monthly_report
WITH renamed AS (
    SELECT business_date AS day, total, futures, cds, irs,
           fo_c AS customer_futures, fo_h AS house_futures,
           cds_c AS customer_cds, cds_h AS house_cds,
           irs_c AS customer_irs, irs_h AS house_irs,
           fo_top5 AS pct_futures, swaps_top5 AS pct_swaps, total_top5 AS pct_total
    FROM margin_monthly_report
)
SELECT strftime(day, '%m/%d/%Y') AS business_date,
       upper(strftime(day, '%b%Y')) AS month_label,
       format('{:,}', round(COLUMNS('^(total|futures|cds|irs|customer_.*|house_.*)$'))::bigint),
       round(COLUMNS('^pct_')::decimal(18, 14) * 100, 1) || '%'
FROM renamed
