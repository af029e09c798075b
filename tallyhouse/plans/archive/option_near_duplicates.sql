-- uses: option_sets
WITH spelled AS (
    SELECT *,
           MAP {
               'account_code': account_code, 'account_type_code': account_type_code,
               'classification_code': classification_code,
               'contract_market_code': contract_market_code, 'country_code': country_code,
               'option_class_code': option_class_code, 'owner_id': owner_id,
               'put_call_indicator': put_call_indicator,
               'special_account_name': special_account_name, 'state_code': state_code,
               'trader_name': trader_name, 'trader_suffix': trader_suffix
           } AS texts
    FROM option_sets
), alike AS (
    SELECT id, report_date, texts, max(id) OVER (
        PARTITION BY [nullif(upper(trim(text, ' ')), '') FOR text IN map_values(texts)],
            reporting_firm_id, futures_expiration_date, expiration_id_date, strike_price,
            delta_factor, report_date, long_qty, short_qty, commercial_flag
    ) AS kept_id
    FROM spelled
)
SELECT a.id, a.kept_id, a.report_date,
       [name FOR name IN map_keys(a.texts) IF a.texts[name] IS DISTINCT FROM kept.texts[name]]
           AS differing_columns
FROM alike a JOIN alike kept ON kept.id = a.kept_id
WHERE a.id <> a.kept_id
