-- uses: product_file_decision
SELECT audit_id, submitter_id, file_date, report_id, uic, instrument_code, product_type, status,
       contract_multiplier, last_trading_date, NOT val_pass AS with_notice
FROM product_stage JOIN product_file_decision USING (audit_id) WHERE all_pass
