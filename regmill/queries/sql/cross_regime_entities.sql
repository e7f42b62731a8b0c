WITH trades AS (
    SELECT * FROM {{trade_reports}} WHERE trade_id IS NOT NULL
), transactions AS (
    SELECT *, [executing_party_lei, transaction_id] AS id FROM {{transaction_reports}}
    WHERE action_type = 'NEW' AND is_identified
), roles AS (
    SELECT reporter_lei AS lei, 'reporter' AS role, [trade_id] AS id FROM trades
    UNION SELECT other_cp_lei, 'counterparty', [trade_id] FROM trades
    UNION SELECT executing_party_lei, 'executor', id FROM transactions
    UNION SELECT unnest(report.Buyr.AcctOwnr).Id.LEI, 'owner', id FROM transactions
    UNION SELECT unnest(report.Sellr.AcctOwnr).Id.LEI, 'owner', id FROM transactions
)
SELECT lei, count(*) FILTER (role = 'reporter') AS emir_reported,
       count(*) FILTER (role = 'counterparty') AS emir_named,
       count(*) FILTER (role = 'executor') AS mifir_executed,
       count(*) FILTER (role = 'owner') AS mifir_named,
       emir_reported + mifir_executed = 0 AS never_reports
FROM roles
WHERE lei IS NOT NULL
GROUP BY lei
