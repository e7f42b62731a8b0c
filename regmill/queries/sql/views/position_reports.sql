SELECT *,
       row_number() OVER (
           PARTITION BY reporter_lei, trade_id
           ORDER BY reporting_ts DESC NULLS LAST, file_modification_time DESC, file_path DESC,
                    contract_value DESC NULLS LAST
       ) AS age,
       count(*) OVER (PARTITION BY reporter_lei, trade_id) AS report_count,
       min(reporting_ts) OVER (PARTITION BY reporter_lei, trade_id) AS first_reporting_ts
FROM {{trade_reports}}
WHERE reporter_lei IS NOT NULL AND trade_id IS NOT NULL
