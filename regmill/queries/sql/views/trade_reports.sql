-- Materialized, because DuckDB can lose fields when it pushes both a struct and its members
-- into one Parquet scan.
WITH good AS MATERIALIZED (
    SELECT file_path, file_modification_time,
           payload.CtrPtySpcfcData.CtrPty AS parties,
           payload.CtrPtySpcfcData.Valtn AS valuation,
           payload.CtrPtySpcfcData.RptgTmStmp AS reporting_ts,
           payload.CmonTradData.CtrctData AS product,
           payload.CmonTradData.TxData AS deal,
           payload.CmonTradData.CtrctMod.ActnTp AS contract_modification_action_type
    FROM emir_bronze
    WHERE corrupted_record IS NULL
)
SELECT *,
       CAST(file_modification_time AT TIME ZONE 'UTC' AS DATE) AS reporting_date,
       CAST(reporting_ts AT TIME ZONE 'UTC' AS DATE) AS day,
       deal.TxId.UnqTxIdr AS trade_id,
       parties.RptgCtrPty.Id.Lgl.Id.LEI AS reporter_lei,
       parties.OthrCtrPty.IdTp.Lgl.Id.LEI AS other_cp_lei,
       product.AsstClss AS asset_class,
       product.CtrctTp AS contract_type,
       deal.NtnlAmt.FrstLeg.Amt.Amt._VALUE AS notional_first_leg_amount,
       deal.NtnlAmt.FrstLeg.Amt.Amt._Ccy AS notional_first_leg_ccy,
       deal.XprtnDt AS expiration_dt,
       deal.EarlyTermntnDt AS early_termination_dt,
       deal.TradClr.ClrSts.Clrd IS NOT NULL AS is_cleared,
       valuation.CtrctVal.Amt._VALUE AS contract_value,
       valuation.CtrctVal.Sgn AS contract_value_sign,
       CASE WHEN NOT contract_value_sign THEN -contract_value ELSE contract_value END AS worth
FROM good
