SELECT file_path, file_name, file_modification_time, ingested_at,
       hdr_pyld_metadata.Hdr.AppHdr AS message,
       hdr_pyld_metadata.Hdr.AppHdr.BizMsgIdr AS biz_msg_id,
       hdr_pyld_metadata.Hdr.AppHdr.Fr.OrgId.Id.OrgId.Othr.Id AS sender_lei,
       hdr_pyld_metadata.Hdr.AppHdr."To".OrgId.Id.OrgId.Othr.Id AS recipient_lei,
       hdr_pyld_metadata.Hdr.AppHdr.CreDt AS header_creation_ts,
       hdr_pyld_metadata.Hdr.AppHdr.Rltd.BizMsgIdr AS related_biz_msg_id,
       hdr_pyld_metadata.Pyld.Document.DerivsTradStatRpt.RptHdr.NbRcrds AS number_of_records,
       hdr_pyld_metadata.Pyld.Document.DerivsTradStatRpt.TradData.DataSetActn AS data_set_action,
       regexp_extract(file_name, '\d{6}-\d') AS batch_numbers,
       regexp_extract(file_name, '\d{6}-\d-\d{6}_') AS batch_name,
       regexp_extract(file_name, '-(\d{6})_', 1) AS day_digits,
       CAST(coalesce(try_strptime('20' || day_digits, '%Y%m%d'),
                     file_modification_time AT TIME ZONE 'UTC') AS DATE) AS reporting_date
FROM emir_headers
