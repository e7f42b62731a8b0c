WITH trades AS (
    SELECT * FROM {{standing_reports}}
    WHERE is_identified AND instrument_isin IS NOT NULL AND trade_dt IS NOT NULL
      AND price_amount IS NOT NULL AND quantity_unit > 0
    QUALIFY row_number() OVER (
        PARTITION BY executing_party_lei, transaction_id
        ORDER BY file_modification_time DESC, quantity_unit DESC, price_amount DESC, trade_dt DESC
    ) = 1
)
SELECT instrument_isin, trade_venue_mic, price_currency, trade_date, count(*) AS transactions,
       sum(quantity_unit) AS quantity,
       sum(CAST(quantity_unit AS DOUBLE) * CAST(price_amount AS DOUBLE)) AS turnover,
       turnover / quantity AS average_price,
       min(price_amount) AS low_price, max(price_amount) AS high_price
FROM trades
GROUP BY 1, 2, 3, 4
