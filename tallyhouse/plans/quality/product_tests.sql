-- Each staged record's mandatory and coded values.
-- An all-null record is added, so that the columns are listed for an empty stage too.
SELECT *,
       to_json(struct_pack(
           currency, product_code, instrument_code, product_description, product_type,
           contract_date, exchange_code, contract_multiplier, uic, uic_order_book, cfi_code,
           clearing_business_date, last_trading_date, negative_price_eligibility, report_id,
           status, unit_of_measure, match_algo, unit_of_measure_quantity, settlement_method,
           tick_increment, flexible_product_eligibility_ind, flex_indicator,
           settlement_determination_method, position_limit_linked_product,
           filac_official_product_name, minimum_tick_value, uic_type
       )) AS mandatory,
       [
           ['option_type', option_type, '0|1'],
           ['settlement_instr_product_type', settlement_instr_product_type,
            'FUT|OOF|OOC|CMDTYSWAP|MLEG'],
           ['product_type', product_type, 'FUT|OOF|OOC|CMDTYSWAP|MLEG'],
           ['settlement_put_call_indicator', settlement_put_call_indicator, '0|1'],
           ['negative_price_eligibility', negative_price_eligibility, 'Y|N'],
           ['status', status, '1|5|6'],
           ['assignment_method', assignment_method, 'P|R'],
           ['match_algo', match_algo, '10[1-5]'],
           ['settlement_method', settlement_method, 'C|P'],
           ['option_expiration_type', option_expiration_type, '0|1|2|99'],
           ['list_method', list_method, '0|1'],
           ['flexible_product_eligibility_ind', flexible_product_eligibility_ind, 'Y|N'],
           ['flex_indicator', flex_indicator, 'Y|N'],
           ['flow_schedule_type', flow_schedule_type, '5|6|7|99'],
           ['settlement_determination_method', settlement_determination_method, '1|2|5'],
           ['option_payout_type', option_payout_type, '[1-8]|99'],
           ['contrary_instructions_allowed', contrary_instructions_allowed, 'Y|N'],
           ['currency_inversion', currency_inversion, '20|21'],
           ['settlement_calculation_method', settlement_calculation_method,
            'VWAP|TWAP|MBO|LTTD|BBID|BOFR|SPRD|OTHR'],
           ['spot_period', spot_period, 'Y|N'],
           ['active_month', active_month, 'Y|N'],
           ['uic_type', uic_type, '1|2']
       ] AS coded
FROM (FROM product_stage UNION ALL BY NAME SELECT NULL::bigint AS audit_id)
