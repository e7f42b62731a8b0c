SELECT executing_party_lei, transaction_id, trade_dt, instrument_isin, quantity_unit, price_amount,
       price_currency, file_path
FROM {{standing_reports}}
