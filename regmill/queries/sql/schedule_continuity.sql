WITH lists AS (
    UNPIVOT (
        SELECT reporter_lei, trade_id,
               [[p.UadjstdFctvDt, p.UadjstdEndDt] FOR p IN deal.TxPric.SchdlPrd] AS PRICE,
               [[p.UadjstdFctvDt, p.UadjstdEndDt] FOR p IN deal.Optn.StrkPricSchdl] AS STRIKE,
               [[p.UadjstdFctvDt, p.UadjstdEndDt] FOR p IN deal.NtnlAmt.FrstLeg.SchdlPrd]
                   AS NTNL_AMT_LEG_1,
               [[p.UadjstdFctvDt, p.UadjstdEndDt] FOR p IN deal.NtnlAmt.ScndLeg.SchdlPrd]
                   AS NTNL_AMT_LEG_2,
               [[p.UadjstdFctvDt, p.UadjstdEndDt] FOR p IN deal.NtnlQty.FrstLeg.Dtls.SchdlPrd]
                   AS NTNL_QTY_LEG_1,
               [[p.UadjstdFctvDt, p.UadjstdEndDt] FOR p IN deal.NtnlQty.ScndLeg.Dtls.SchdlPrd]
                   AS NTNL_QTY_LEG_2
        FROM {{latest_positions}}
    ) ON COLUMNS(* EXCLUDE (reporter_lei, trade_id)) INTO NAME schedule_type VALUE list
), entries AS (
    SELECT * EXCLUDE (list), generate_subscripts(list, 1) AS place, unnest(list) AS dates FROM lists
), periods AS (
    SELECT reporter_lei, trade_id, schedule_type, dates[1] AS starts, dates[2] AS ends,
           lag(dates[2]) OVER (PARTITION BY reporter_lei, trade_id, schedule_type
                               ORDER BY dates[1], place) AS previous_end
    FROM entries
    WHERE dates[1] IS NOT NULL
)
SELECT reporter_lei, trade_id, schedule_type, CAST(count(*) AS INTEGER) AS periods,
       CAST(count(*) FILTER (ends < starts) AS INTEGER) AS inverted,
       CAST(count(*) FILTER (starts > previous_end + 1) AS INTEGER) AS gap_count,
       CAST(count(*) FILTER (starts <= previous_end) AS INTEGER) AS overlap_count
FROM periods
GROUP BY 1, 2, 3
