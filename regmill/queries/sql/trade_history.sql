WITH kept AS (
    SELECT reporter_lei, trade_id, reporting_ts,
           struct_pack(notional_first_leg_amount, notional_first_leg_ccy, expiration_dt,
                       early_termination_dt) AS terms
    FROM {{position_reports}}
    WHERE reporting_ts IS NOT NULL
    QUALIFY age = min(age) OVER (PARTITION BY reporter_lei, trade_id, reporting_ts)
), marked AS (
    SELECT *, terms IS DISTINCT FROM lag(terms)
                  OVER (PARTITION BY reporter_lei, trade_id ORDER BY reporting_ts) AS is_start
    FROM kept
), numbered AS (
    SELECT *, CAST(count(*) FILTER (is_start)
                   OVER (PARTITION BY reporter_lei, trade_id ORDER BY reporting_ts)
                   AS INTEGER) AS version_no
    FROM marked
), versions AS (
    SELECT reporter_lei, trade_id, version_no, terms, min(reporting_ts) AS valid_from,
           count(*) AS snapshots
    FROM numbered
    GROUP BY 1, 2, 3, 4
)
SELECT reporter_lei, trade_id, version_no, valid_from,
       lead(valid_from) OVER (PARTITION BY reporter_lei, trade_id ORDER BY version_no) AS valid_to,
       terms.*, snapshots
FROM versions
