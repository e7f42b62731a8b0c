WITH trades AS (
    SELECT payload.CmonTradData.TxData AS deal, ingested_at,
           CAST(file_modification_time AT TIME ZONE 'UTC' AS DATE) AS reporting_date
    FROM emir_bronze
), prices AS (
    SELECT *, 'PRICE' AS schedule_type, deal.TxPric.SchdlPrd AS list FROM trades
    UNION ALL SELECT *, 'STRIKE', deal.Optn.StrkPricSchdl FROM trades
), amounts AS (
    SELECT *, 'NTNL_AMT_LEG_1' AS schedule_type, deal.NtnlAmt.FrstLeg.SchdlPrd AS list FROM trades
    UNION ALL SELECT *, 'NTNL_AMT_LEG_2', deal.NtnlAmt.ScndLeg.SchdlPrd FROM trades
), quantities AS (
    SELECT *, 'NTNL_QTY_LEG_1' AS schedule_type, deal.NtnlQty.FrstLeg.Dtls.SchdlPrd AS list
    FROM trades
    UNION ALL SELECT *, 'NTNL_QTY_LEG_2', deal.NtnlQty.ScndLeg.Dtls.SchdlPrd FROM trades
), entries AS (
    SELECT * EXCLUDE (list), generate_subscripts(list, 1) AS place, unnest(list) AS p FROM prices
    UNION ALL BY NAME
    SELECT * EXCLUDE (list), generate_subscripts(list, 1) AS place, unnest(list) AS a FROM amounts
    UNION ALL BY NAME
    SELECT * EXCLUDE (list), generate_subscripts(list, 1) AS place, unnest(list) AS q
    FROM quantities
)
SELECT deal.TxId.UnqTxIdr AS trade_id, reporting_date, ingested_at,
       CAST(place - 1 AS INTEGER) AS sequence_no, schedule_type,
       coalesce(p.UadjstdFctvDt, a.UadjstdFctvDt, q.UadjstdFctvDt) AS unadj_effective_dt,
       coalesce(p.UadjstdEndDt, a.UadjstdEndDt, q.UadjstdEndDt) AS unadj_end_dt,
       coalesce(p.Pric.MntryVal.Amt._VALUE, a.Amt.Amt._VALUE) AS amount,
       coalesce(p.Pric.MntryVal.Amt._Ccy, a.Amt.Amt._Ccy) AS amount_ccy,
       p.Pric.MntryVal.Sgn AS amount_sign, p.Pric.Pctg AS percentage, q.Qty AS quantity
FROM entries
WHERE p IS NOT NULL OR a IS NOT NULL OR q IS NOT NULL
