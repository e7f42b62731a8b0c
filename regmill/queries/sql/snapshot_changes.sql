WITH snapshots AS (
    SELECT reporter_lei, day, list(trade_id) AS trades,
           list(CAST(json_array(trade_id, CAST(notional_first_leg_amount AS VARCHAR),
                                notional_first_leg_ccy, expiration_dt, early_termination_dt)
                     AS VARCHAR)) AS states
    FROM {{daily_positions}}
    GROUP BY reporter_lei, day
), compared AS (
    SELECT reporter_lei, day, lag(day) OVER days AS previous_day, len(trades) AS present,
           coalesce(len(lag(trades) OVER days), 0) AS present_before,
           coalesce(len(list_intersect(trades, lag(trades) OVER days)), 0) AS stayed,
           coalesce(len(list_intersect(states, lag(states) OVER days)), 0) AS unchanged
    FROM snapshots
    WINDOW days AS (PARTITION BY reporter_lei ORDER BY day)
)
SELECT reporter_lei, day, previous_day, present - stayed AS appeared,
       present_before - stayed AS vanished, stayed - unchanged AS changed, unchanged
FROM compared
