WITH RECURSIVE trades AS (
    SELECT trade_id, min(nullif(deal.PrrTxId.UnqTxIdr, trade_id)) AS parent_trade_id
    FROM {{trade_reports}}
    WHERE trade_id IS NOT NULL
    GROUP BY trade_id
), roots AS (
    SELECT trade_id, true AS root_reported FROM trades WHERE parent_trade_id IS NULL
    UNION
    SELECT parent_trade_id, false FROM trades
    WHERE parent_trade_id NOT IN (SELECT trade_id FROM trades)
), descent AS (
    SELECT trade_id, trade_id AS root_trade_id, 0 AS depth, root_reported FROM roots
    UNION ALL
    SELECT t.trade_id, d.root_trade_id, d.depth + 1, d.root_reported
    FROM descent d JOIN trades t ON t.parent_trade_id = d.trade_id
)
SELECT trade_id, parent_trade_id, root_trade_id, depth, root_reported, depth IS NULL AS in_loop
FROM trades LEFT JOIN descent USING (trade_id)
