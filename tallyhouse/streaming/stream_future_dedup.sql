-- uses: future_sets
SELECT id, reporting_firm_id, account_code, contract_market_code, report_date, long_qty, short_qty,
       trader_name, copies
FROM future_sets
