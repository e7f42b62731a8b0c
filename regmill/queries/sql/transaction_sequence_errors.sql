SELECT executing_party_lei, transaction_id, file_path, file_modification_time,
       CASE WHEN balance > 1 THEN 'DUPLICATE_NEW' ELSE 'UNMATCHED_CANCEL' END AS error,
       state_before, new_rows, cancel_rows
FROM {{transaction_balances}}
WHERE balance NOT BETWEEN 0 AND 1
