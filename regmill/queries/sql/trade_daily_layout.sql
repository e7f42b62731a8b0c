SELECT reporting_date, count(*) AS row_count, count(DISTINCT trade_id) AS trades,
       count(DISTINCT file_path) AS source_files,
       min(reporting_ts) AS first_reporting_ts, max(reporting_ts) AS last_reporting_ts
FROM {{trade_reports}}
GROUP BY reporting_date
