WITH sides AS (
    SELECT executing_party_lei, transaction_id, trade_dt,
           [coalesce('L' || o.Id.LEI, 'P' || o.Id.Prsn.Othr.Id) FOR o IN report.Buyr.AcctOwnr]
               AS buyers,
           [coalesce('L' || o.Id.LEI, 'P' || o.Id.Prsn.Othr.Id) FOR o IN report.Sellr.AcctOwnr]
               AS sellers
    FROM {{standing_reports}}
    WHERE is_identified
)
SELECT executing_party_lei, transaction_id,
       CASE party[1] WHEN 'L' THEN 'LEI' ELSE 'PERSON' END AS party_kind, party[2:] AS party_id,
       min(trade_dt) AS trade_dt
FROM (SELECT *, unnest(list_intersect(buyers, sellers)) AS party FROM sides)
WHERE party IS NOT NULL
GROUP BY 1, 2, 3, 4
