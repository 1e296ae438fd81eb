-- One row per stored row and bar rule it breaks.
SELECT symbol, timestamp, processing_timestamp, 'counts' AS rule FROM bar_store WHERE coalesce(trades <> buys + sells OR trades < 0 OR buys < 0 OR sells < 0, false)
UNION ALL
SELECT symbol, timestamp, processing_timestamp, 'range' AS rule FROM bar_store WHERE coalesce(trades > 0 AND (low > high OR open < low OR open > high OR close < low OR close > high), false)
UNION ALL
SELECT symbol, timestamp, processing_timestamp, 'buy_side' AS rule FROM bar_store WHERE coalesce((buys > 0 AND buy_low > buy_high) OR (buys = 0 AND buy_volume <> 0), false)
UNION ALL
SELECT symbol, timestamp, processing_timestamp, 'sell_side' AS rule FROM bar_store WHERE coalesce((sells > 0 AND sell_low > sell_high) OR (sells = 0 AND sell_volume <> 0), false)
UNION ALL
SELECT symbol, timestamp, processing_timestamp, 'stamps' AS rule FROM bar_store WHERE coalesce(timestamp_tf_rounded_tz IS DISTINCT FROM timestamp OR timestamp_tf_rounded_ntz IS DISTINCT FROM timezone('UTC', timestamp), false)
