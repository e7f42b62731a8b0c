SELECT reporter_lei, trade_id, reporting_ts, reporting_date, file_path, other_cp_lei, asset_class,
       contract_modification_action_type, notional_first_leg_amount, notional_first_leg_ccy,
       contract_value, contract_value_sign, report_count
FROM {{latest_positions}}
