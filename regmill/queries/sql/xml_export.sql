SELECT arrival_date, action_type,
       trim(transaction_id, blanks) AS transaction_id,
       trim(executing_party_lei, blanks) AS executing_party_lei,
       trade_dt, price_amount, trim(price_currency, blanks) AS price_currency,
       trim(report.FinInstrm.Othr.FinInstrmGnlAttrbts.FullNm, blanks) AS instrument_full_name,
       CAST(coalesce(list_count(report.Buyr.AcctOwnr), 0) AS INTEGER) AS buyer_owners
FROM (SELECT *, ' ' || chr(9) || chr(10) || chr(13) AS blanks FROM {{transaction_reports}})
WHERE has_payload
