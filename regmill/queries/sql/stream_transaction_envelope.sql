SELECT file_path, transaction_id, action_type, executing_party_lei,
       biz_msg_id, vendor_submitting_entity_id, header_creation_ts, related_biz_msg_id
FROM {{transaction_reports}} JOIN {{mifir_files}} USING (file_path)
