SELECT reporter_lei, other_cp_lei, valuation.CtrctVal.Amt._Ccy AS contract_value_ccy,
       count(*) AS positions, count(worth) AS valued_positions,
       coalesce(sum(worth), 0) AS net_value,
       coalesce(sum(worth) FILTER (worth > 0), 0) AS positive_value
FROM {{open_positions}}
GROUP BY 1, 2, 3
