SELECT regulation, file_path, biz_msg_id,
       CAST(file_modification_time AT TIME ZONE 'UTC' AS DATE) AS reporting_date,
       NULL::VARCHAR AS file_date_str, NULL::INTEGER AS batch_index, NULL::INTEGER AS batch_size,
       NULL::INTEGER AS file_version, NULL::VARCHAR AS client_id_from_filename,
       NULL::VARCHAR AS filename_timestamp, NULL::TIMESTAMPTZ AS filename_timestamp_parsed,
       NULL::INTEGER AS filename_sequence
FROM (
    SELECT 'EMIR' AS regulation, * FROM {{emir_files}}
    UNION ALL BY NAME
    SELECT 'MIFIR' AS regulation, * FROM {{mifir_files}}
)
