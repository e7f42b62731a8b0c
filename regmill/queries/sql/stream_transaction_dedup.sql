SELECT DISTINCT ON (report)
       executing_party_lei, transaction_id, trade_dt, instrument_isin, quantity_unit, price_amount
FROM {{transaction_reports}}
WHERE report IS NOT NULL
