SELECT * FROM {{position_reports}}
WHERE reporting_ts IS NOT NULL
QUALIFY age = min(age) OVER (PARTITION BY reporter_lei, trade_id, day)
