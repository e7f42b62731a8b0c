WITH derivatives AS (
    SELECT trade_id, NULL::VARCHAR[] AS transaction, to_json(product.UndrlygInstrm) AS underlying
    FROM {{trade_reports}}
    WHERE trade_id IS NOT NULL
    UNION ALL
    SELECT NULL, [executing_party_lei, transaction_id],
           to_json(report.FinInstrm.Othr.DerivInstrmAttrbts.UndrlygInstrm)
    FROM {{transaction_reports}}
    WHERE is_identified
)
SELECT node.value ->> '$' AS isin,
       CASE WHEN contains(node.fullkey, '.Bskt') THEN 'BASKET'
            WHEN contains(node.fullkey, '.Indx') THEN 'INDEX' ELSE 'DIRECT' END AS link,
       count(DISTINCT trade_id) AS emir_trades, count(DISTINCT transaction) AS mifir_transactions
FROM derivatives, LATERAL json_tree(underlying) AS node
WHERE node.type = 'VARCHAR' AND contains(node.fullkey, '.ISIN')
GROUP BY 1, 2
