SELECT file_path, file_modification_time,
       payload.New AS report,
       CASE WHEN payload.New IS NOT NULL THEN 'NEW'
            WHEN payload.Cxl IS NOT NULL THEN 'CXL' ELSE 'UNKNOWN' END AS action_type,
       coalesce(payload.New.TxId, payload.Cxl.TxId) AS transaction_id,
       coalesce(payload.New.ExctgPty, payload.Cxl.ExctgPty) AS executing_party_lei,
       coalesce(payload.New.SubmitgPty, payload.Cxl.SubmitgPty) AS submitting_party_lei,
       transaction_id IS NOT NULL AND executing_party_lei IS NOT NULL AS is_identified,
       payload.New.Tx.TradDt AS trade_dt,
       CAST(trade_dt AT TIME ZONE 'UTC' AS DATE) AS trade_date,
       CAST(file_modification_time AT TIME ZONE 'UTC' AS DATE) AS arrival_date,
       payload.New.Tx.TradVn AS trade_venue_mic,
       payload.New.Tx.TradPlcMtchgId AS trade_place_matching_id,
       payload.New.Tx.Qty.Unit AS quantity_unit,
       payload.New.Tx.Pric.Pric.MntryVal.Amt._VALUE AS price_amount,
       payload.New.Tx.Pric.Pric.MntryVal.Amt._Ccy AS price_currency,
       coalesce(payload.New.FinInstrm.Id._VALUE,
                payload.New.FinInstrm.Othr.FinInstrmGnlAttrbts.Id._VALUE) AS instrument_isin,
       payload IS NOT NULL AS has_payload
FROM mifir_bronze
WHERE corrupted_record IS NULL
