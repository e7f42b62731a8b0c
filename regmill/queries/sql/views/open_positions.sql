SELECT * FROM {{latest_positions}} WHERE contract_modification_action_type IS DISTINCT FROM 'TERM'
