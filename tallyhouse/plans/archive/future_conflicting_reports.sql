SELECT reporting_firm_id, account_code, contract_market_code, futures_expiration_date, report_date,
       count(DISTINCT [long_qty, short_qty]) AS versions, count(*) AS report_rows,
       max(id) AS latest_id,
       arg_max_null(long_qty, id) AS long_qty, arg_max_null(short_qty, id) AS short_qty
FROM future_archive
WHERE reporting_firm_id IS NOT NULL AND account_code IS NOT NULL AND report_date IS NOT NULL
  AND contract_market_code IS NOT NULL AND futures_expiration_date IS NOT NULL
GROUP BY ALL HAVING versions > 1
