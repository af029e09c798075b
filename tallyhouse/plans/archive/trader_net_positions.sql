-- uses: option_sets
-- uses: future_sets
WITH futures AS (
    SELECT report_date, contract_market_code, owner_id, count(*) AS future_rows,
           sum(coalesce(long_qty, 0) - coalesce(short_qty, 0)) AS futures_net
    FROM future_sets GROUP BY ALL
), options AS (
    SELECT report_date, contract_market_code, owner_id, count(*) AS option_rows,
           sum((coalesce(long_qty, 0)::decimal(20, 0) - coalesce(short_qty, 0)) * delta_factor)
               AS options_net
    FROM option_sets GROUP BY ALL
)
SELECT report_date, contract_market_code, owner_id,
       coalesce(futures_net, 0) AS futures_net, coalesce(options_net, 0) AS options_net,
       coalesce(future_rows, 0) AS future_rows, coalesce(option_rows, 0) AS option_rows
FROM futures FULL JOIN options USING (report_date, contract_market_code, owner_id)
WHERE report_date IS NOT NULL AND contract_market_code IS NOT NULL AND owner_id IS NOT NULL
