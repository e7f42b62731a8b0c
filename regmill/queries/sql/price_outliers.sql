SELECT executing_party_lei, transaction_id, instrument_isin, price_currency, trade_date,
       price_amount, CAST(middle AS DOUBLE) AS median_price, peers
FROM (
    SELECT *, median(CAST(price_amount AS DECIMAL(28, 7))) OVER market AS middle,
           count(*) OVER market AS peers
    FROM {{transaction_reports}}
    WHERE instrument_isin IS NOT NULL AND price_currency IS NOT NULL AND trade_dt IS NOT NULL
      AND price_amount > 0
    WINDOW market AS (PARTITION BY instrument_isin, price_currency, trade_date)
)
WHERE peers >= 5 AND (price_amount > 2 * middle OR 2 * price_amount < middle)
