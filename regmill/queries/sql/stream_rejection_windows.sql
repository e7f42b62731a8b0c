SELECT regime,
       date_trunc('hour', file_modification_time AT TIME ZONE 'UTC') AT TIME ZONE 'UTC'
           AS window_start,
       count(*) AS total_rows, count(corrupted_record) AS rejected_rows,
       count(rescued_data) AS rescued_rows, count(corrupted_record) / count(*) AS rejection_rate
FROM {{raw_rows}}
GROUP BY 1, 2
