WITH RECURSIVE files AS (
    SELECT executing_party_lei, transaction_id, file_path, file_modification_time,
           count(*) FILTER (action_type = 'NEW') AS new_rows,
           count(*) FILTER (action_type = 'CXL') AS cancel_rows,
           max(quantity_unit) AS quantity_unit,
           row_number() OVER (PARTITION BY executing_party_lei, transaction_id
                              ORDER BY file_modification_time, file_path) AS place
    FROM {{transaction_reports}}
    WHERE is_identified
    GROUP BY 1, 2, 3, 4
), balances AS (
    SELECT *, 0 AS state_before, new_rows - cancel_rows AS balance FROM files WHERE place = 1
    UNION ALL
    SELECT f.*, least(greatest(b.balance, 0), 1),
           least(greatest(b.balance, 0), 1) + f.new_rows - f.cancel_rows
    FROM balances b JOIN files f
      ON f.executing_party_lei = b.executing_party_lei AND f.transaction_id = b.transaction_id
     AND f.place = b.place + 1
)
SELECT * FROM balances
