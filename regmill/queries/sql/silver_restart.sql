WITH trades AS (
    SELECT CAST(file_modification_time AT TIME ZONE 'UTC' AS DATE) AS reporting_date,
           payload.CmonTradData.TxData AS deal, payload.CtrPtySpcfcData.CtrPty AS parties
    FROM emir_bronze
)
SELECT reporting_date, count(*) AS trade_rows,
       CAST(sum(list_sum([
           0, list_count(deal.TxPric.SchdlPrd), list_count(deal.Optn.StrkPricSchdl),
           list_count(deal.NtnlAmt.FrstLeg.SchdlPrd), list_count(deal.NtnlAmt.ScndLeg.SchdlPrd),
           list_count(deal.NtnlQty.FrstLeg.Dtls.SchdlPrd),
           list_count(deal.NtnlQty.ScndLeg.Dtls.SchdlPrd)
       ])) AS BIGINT) AS schedule_rows,
       CAST(coalesce(sum(list_count(parties.Bnfcry)), 0) AS BIGINT) AS beneficiary_rows
FROM trades
GROUP BY reporting_date
