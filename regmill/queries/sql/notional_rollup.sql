SELECT day, notional_first_leg_ccy,
       CAST(grouping(asset_class) + grouping(contract_type) AS INTEGER) AS level,
       asset_class, contract_type, count(*) AS positions,
       count(*) FILTER (is_cleared) AS cleared_positions,
       coalesce(sum(notional_first_leg_amount), 0) AS notional,
       coalesce(sum(notional_first_leg_amount) FILTER (is_cleared), 0) AS cleared_notional
FROM {{daily_positions}}
WHERE contract_modification_action_type IS DISTINCT FROM 'TERM'
GROUP BY day, notional_first_leg_ccy, ROLLUP (asset_class, contract_type)
