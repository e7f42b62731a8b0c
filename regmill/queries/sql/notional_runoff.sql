WITH months AS (
    SELECT last_day(date_trunc('month', (SELECT max(day) FROM {{latest_positions}}))
                    + to_months(CAST(n AS INTEGER))) AS month_end
    FROM range(12) offsets(n)
), outstanding AS (
    SELECT month_end, notional_first_leg_ccy, notional_first_leg_amount,
           [p.Amt.Amt._VALUE FOR p IN deal.NtnlAmt.FrstLeg.SchdlPrd
            IF p.Amt.Amt._VALUE IS NOT NULL AND p.UadjstdFctvDt <= month_end
               AND (p.UadjstdEndDt IS NULL OR p.UadjstdEndDt >= month_end)][-1] AS scheduled
    FROM {{open_positions}} JOIN months ON expiration_dt IS NULL OR expiration_dt >= month_end
)
SELECT month_end, notional_first_leg_ccy, count(*) AS positions,
       count(scheduled) AS scheduled_positions,
       sum(coalesce(CAST(round(scheduled, 5) AS DECIMAL(25, 5)), notional_first_leg_amount, 0))
           AS notional
FROM outstanding
GROUP BY 1, 2
