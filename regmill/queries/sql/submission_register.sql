SELECT regulation, file_path, reporting_date, biz_msg_id, header_creation_ts, related_biz_msg_id,
       sender_lei, number_of_records, vendor_submitting_entity_id, possible_duplicate
FROM (
    SELECT 'EMIR' AS regulation, * FROM {{emir_files}}
    UNION ALL BY NAME
    SELECT 'MIFIR' AS regulation, * FROM {{mifir_files}}
)
