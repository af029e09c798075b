-- uses: future_sets
WITH per_trader AS (
    SELECT report_date, contract_market_code, owner_id,
           sum(coalesce(long_qty, 0)) AS longs, sum(coalesce(short_qty, 0)) AS shorts
    FROM future_sets WHERE report_date IS NOT NULL AND contract_market_code IS NOT NULL GROUP BY ALL
)
SELECT report_date, contract_market_code, count(*) AS traders,
       sum(longs) AS total_long, sum(shorts) AS total_short,
       list_sum(max(longs, 5)) / nullif(sum(longs), 0) AS long_top5,
       list_sum(max(shorts, 5)) / nullif(sum(shorts), 0) AS short_top5
FROM per_trader GROUP BY ALL
