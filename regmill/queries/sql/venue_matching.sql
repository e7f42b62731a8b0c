WITH matches AS (
    SELECT trade_venue_mic, trade_place_matching_id, count(DISTINCT executing_party_lei) AS firms,
           list_filter([
               CASE WHEN count(DISTINCT [instrument_isin]) > 1 THEN 'instrument_isin' END,
               CASE WHEN count(DISTINCT [quantity_unit]) > 1 THEN 'quantity_unit' END,
               CASE WHEN count(DISTINCT [price_amount]) > 1 THEN 'price_amount' END,
               CASE WHEN count(DISTINCT [price_currency]) > 1 THEN 'price_currency' END,
               CASE WHEN max(trade_dt) > min(trade_dt) + INTERVAL 1 SECOND THEN 'trade_dt' END
           ], lambda name: name IS NOT NULL) AS breaks
    FROM {{standing_reports}}
    WHERE is_identified AND trade_venue_mic IS NOT NULL AND trade_place_matching_id IS NOT NULL
    GROUP BY 1, 2
)
SELECT trade_venue_mic, trade_place_matching_id, firms,
       CASE WHEN firms = 1 THEN 'SINGLE' WHEN len(breaks) = 0 THEN 'MATCHED' ELSE 'BROKEN' END
           AS status,
       breaks
FROM matches
