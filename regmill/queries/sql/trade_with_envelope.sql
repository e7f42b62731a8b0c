SELECT file_path, trade_id, reporter_lei, reporting_ts, t.reporting_date, notional_first_leg_amount,
       biz_msg_id, sender_lei, recipient_lei, header_creation_ts,
       TRY_CAST(batch_numbers[8:8] AS INTEGER) AS file_version
FROM {{trade_reports}} t JOIN {{emir_files}} USING (file_path)
