SELECT reporter_lei, trade_id, first_reporting_ts, reporting_ts, contract_modification_action_type,
       notional_first_leg_amount, contract_value, expiration_dt, file_path
FROM {{open_positions}}
