WITH first_reports AS (
    SELECT executing_party_lei,
           arrival_date - trade_date
               - CASE isodow(trade_date) WHEN 5 THEN 3 WHEN 6 THEN 2 ELSE 1 END AS days_late
    FROM {{transaction_reports}}
    WHERE action_type = 'NEW' AND is_identified AND trade_dt IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY executing_party_lei, transaction_id
                               ORDER BY file_modification_time, trade_dt) = 1
)
SELECT executing_party_lei, count(*) AS transactions,
       count(*) FILTER (days_late > 0) AS late_transactions,
       late_transactions / transactions AS late_rate,
       CAST(greatest(max(days_late), 0) AS INTEGER) AS max_days_late
FROM first_reports
GROUP BY executing_party_lei
