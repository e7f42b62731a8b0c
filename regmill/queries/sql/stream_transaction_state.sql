SELECT executing_party_lei, transaction_id,
       CASE WHEN arg_max(balance, place) >= 1 THEN 'LIVE' ELSE 'CANCELLED' END AS status,
       CAST(sum(new_rows) AS BIGINT) AS new_rows, CAST(sum(cancel_rows) AS BIGINT) AS cancel_rows,
       max(file_modification_time) AS updated_at,
       CASE WHEN arg_max(balance, place) >= 1
            THEN last(quantity_unit ORDER BY place) FILTER (new_rows > 0) END AS quantity_unit
FROM {{transaction_balances}}
GROUP BY executing_party_lei, transaction_id
