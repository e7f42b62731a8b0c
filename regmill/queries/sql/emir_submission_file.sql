SELECT file_path, file_name, reporting_date,
       day_digits[1:2] || '-' || day_digits[3:4] || '-' || day_digits[5:6] AS file_date_str,
       TRY_CAST(batch_numbers[1:3] AS INTEGER) AS batch_index,
       TRY_CAST(batch_numbers[4:6] AS INTEGER) AS batch_size,
       TRY_CAST(batch_numbers[8:8] AS INTEGER) AS file_version,
       biz_msg_id, message.MsgDefIdr AS message_def_id, message.BizSvc AS business_service,
       message.CharSet AS header_char_set, header_creation_ts,
       sender_lei,
       message.Fr.OrgId.Id.OrgId.Othr.SchmeNm.Cd AS sender_scheme_cd,
       message.Fr.OrgId.Id.OrgId.Othr.SchmeNm.Prtry AS sender_scheme_proprietary,
       recipient_lei,
       message."To".OrgId.Id.OrgId.Othr.SchmeNm.Cd AS recipient_scheme_cd,
       message."To".OrgId.Id.OrgId.Othr.SchmeNm.Prtry AS recipient_scheme_proprietary,
       related_biz_msg_id, message.Rltd.MsgDefIdr AS related_message_def_id,
       message.Rltd.BizSvc AS related_business_service,
       message.Rltd.CharSet AS related_char_set, message.Rltd.CreDt AS related_creation_ts,
       message.Rltd.Fr.OrgId.Id.OrgId.Othr.Id AS related_sender_lei,
       message.Rltd.Fr.OrgId.Id.OrgId.Othr.SchmeNm.Cd AS related_sender_scheme_cd,
       message.Rltd.Fr.OrgId.Id.OrgId.Othr.SchmeNm.Prtry AS related_sender_scheme_proprietary,
       message.Rltd."To".OrgId.Id.OrgId.Othr.Id AS related_recipient_lei,
       message.Rltd."To".OrgId.Id.OrgId.Othr.SchmeNm.Cd AS related_recipient_scheme_cd,
       message.Rltd."To".OrgId.Id.OrgId.Othr.SchmeNm.Prtry AS related_recipient_scheme_proprietary,
       number_of_records, data_set_action, ingested_at, 'EMIR' AS regulation
FROM {{emir_files}}
