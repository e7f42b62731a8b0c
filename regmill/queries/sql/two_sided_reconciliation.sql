WITH sides AS (
    SELECT * FROM {{daily_positions}} WHERE other_cp_lei <> reporter_lei
), compared AS (
    SELECT a.trade_id, a.day, a.reporter_lei, a.other_cp_lei,
           CASE WHEN b.trade_id IS NOT NULL THEN list_filter([
               CASE WHEN a.contract_type IS DISTINCT FROM b.contract_type THEN 'contract_type' END,
               CASE WHEN a.notional_first_leg_amount IS DISTINCT FROM b.notional_first_leg_amount
                    THEN 'notional_first_leg_amount' END,
               CASE WHEN a.notional_first_leg_ccy IS DISTINCT FROM b.notional_first_leg_ccy
                    THEN 'notional_first_leg_ccy' END,
               CASE WHEN a.expiration_dt IS DISTINCT FROM b.expiration_dt THEN 'expiration_dt' END,
               CASE WHEN a.worth IS DISTINCT FROM -b.worth THEN 'contract_value' END
           ], lambda name: name IS NOT NULL) END AS breaks
    FROM sides a
    LEFT JOIN sides b ON b.trade_id = a.trade_id AND b.day = a.day
                     AND b.reporter_lei = a.other_cp_lei AND b.other_cp_lei = a.reporter_lei
)
SELECT trade_id, day, reporter_lei, other_cp_lei,
       CASE WHEN breaks IS NULL THEN 'UNPAIRED' WHEN len(breaks) = 0 THEN 'MATCHED'
            ELSE 'BROKEN' END AS status,
       breaks
FROM compared
