SELECT file_path, file_modification_time,
       hdr_pyld_metadata.UVHeader.UVHeader.SubmittingEntityID AS vendor_submitting_entity_id,
       hdr_pyld_metadata.BizAppHeader.AppHdr.BizMsgIdr AS biz_msg_id,
       hdr_pyld_metadata.BizAppHeader.AppHdr.CreDt AS header_creation_ts,
       hdr_pyld_metadata.BizAppHeader.AppHdr.PssblDplct AS possible_duplicate,
       hdr_pyld_metadata.BizAppHeader.AppHdr.Rltd.BizMsgIdr AS related_biz_msg_id,
       CAST(coalesce(try_strptime(regexp_extract(file_name, '^\d+_(\d{14})_', 1), '%Y%m%d%H%M%S'),
                     file_modification_time AT TIME ZONE 'UTC') AS DATE) AS reporting_date
FROM mifir_headers
