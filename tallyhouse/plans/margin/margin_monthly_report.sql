-- uses: named_month_end_rows
-- uses: margin_group_ranking
WITH totals AS (
    SELECT business_date,
           sum(held) FILTER (market = 'FuturesOptions') AS futures,
           sum(held) FILTER (market = 'CDS') AS cds,
           sum(held) FILTER (market = 'IRS') AS irs,
           sum(held) FILTER (market = 'FuturesOptions' AND origin = 'C') AS fo_c,
           sum(held) FILTER (market = 'FuturesOptions' AND origin = 'H') AS fo_h,
           sum(held) FILTER (market = 'CDS' AND origin = 'C') AS cds_c,
           sum(held) FILTER (market = 'CDS' AND origin = 'H') AS cds_h,
           sum(held) FILTER (market = 'IRS' AND origin = 'C') AS irs_c,
           sum(held) FILTER (market = 'IRS' AND origin = 'H') AS irs_h
    FROM named_month_end_rows GROUP BY ALL
), shares AS (
    SELECT business_date,
           sum(customer_fo) FILTER (fo_rank <= 5)::double / sum(customer_fo) AS fo_top5,
           sum(customer_swaps) FILTER (swaps_rank <= 5)::double / sum(customer_swaps) AS swaps_top5,
           sum(customer_total) FILTER (total_rank <= 5)::double / sum(customer_total) AS total_top5
    FROM margin_group_ranking GROUP BY ALL
)
SELECT business_date, coalesce(cds + irs + futures, cds, irs + futures) AS total,
       * EXCLUDE (business_date)
FROM totals JOIN shares USING (business_date)
