SELECT reporter_lei, p.PmtPyer.Lgl.LEI AS payer_lei, p.PmtRcvr.Lgl.LEI AS receiver_lei,
       p.PmtTp.Tp AS payment_type, p.PmtAmt.Amt._Ccy AS ccy, count(*) AS payments,
       sum(CASE WHEN NOT p.PmtAmt.Sgn THEN -p.PmtAmt.Amt._VALUE ELSE p.PmtAmt.Amt._VALUE END)
           AS amount,
       max(p.PmtDt) AS last_payment_dt
FROM (SELECT reporter_lei, unnest(deal.OthrPmt) AS p FROM {{latest_positions}})
WHERE p.PmtAmt.Amt._VALUE IS NOT NULL
GROUP BY 1, 2, 3, 4, 5
