-- The bar of each trade's minute so far, in seq order; equal seqs see each other.
WITH t AS (
    SELECT symbol, seq AS ord, timestamp, arrival_ts, side = 'Buy' AND side IS NOT NULL AS is_buy,
           coalesce(CAST(size AS DOUBLE), 0.0) AS qty, coalesce(CAST(price AS DOUBLE), 0.0) AS px,
           TIMESTAMPTZ '1970-01-01 00:00:00+00' + to_microseconds((epoch_us(timestamp) // 60000000 + 1) * 60000000) AS window_end
    FROM trade_history
    WHERE timestamp IS NOT NULL
)
SELECT ord AS seq, symbol, window_end,
  count(*) OVER (PARTITION BY symbol, window_end ORDER BY ord RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS trades,
  count_if(is_buy) OVER (PARTITION BY symbol, window_end ORDER BY ord RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS buys,
  count_if(NOT is_buy) OVER (PARTITION BY symbol, window_end ORDER BY ord RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sells,
  sum(CASE WHEN is_buy THEN qty ELSE 0.0 END) OVER (PARTITION BY symbol, window_end ORDER BY ord RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS buy_volume,
  sum(CASE WHEN NOT is_buy THEN qty ELSE 0.0 END) OVER (PARTITION BY symbol, window_end ORDER BY ord RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sell_volume,
  coalesce(arg_min(px, ord) FILTER (WHERE is_buy) OVER (PARTITION BY symbol, window_end ORDER BY ord RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), -1.0) AS buy_open,
  coalesce(arg_min(px, ord) FILTER (WHERE NOT is_buy) OVER (PARTITION BY symbol, window_end ORDER BY ord RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), -1.0) AS sell_open,
  coalesce(max(px) FILTER (WHERE is_buy) OVER (PARTITION BY symbol, window_end ORDER BY ord RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), -1.0) AS buy_high,
  coalesce(max(px) FILTER (WHERE NOT is_buy) OVER (PARTITION BY symbol, window_end ORDER BY ord RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), -1.0) AS sell_high,
  coalesce(min(px) FILTER (WHERE is_buy) OVER (PARTITION BY symbol, window_end ORDER BY ord RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), -1.0) AS buy_low,
  coalesce(min(px) FILTER (WHERE NOT is_buy) OVER (PARTITION BY symbol, window_end ORDER BY ord RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), -1.0) AS sell_low,
  coalesce(arg_max(px, ord) FILTER (WHERE is_buy) OVER (PARTITION BY symbol, window_end ORDER BY ord RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), -1.0) AS buy_close,
  coalesce(arg_max(px, ord) FILTER (WHERE NOT is_buy) OVER (PARTITION BY symbol, window_end ORDER BY ord RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), -1.0) AS sell_close,
  arg_max(timestamp, ord) FILTER (WHERE is_buy) OVER (PARTITION BY symbol, window_end ORDER BY ord RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS last_buy_timestamp,
  arg_max(timestamp, ord) FILTER (WHERE NOT is_buy) OVER (PARTITION BY symbol, window_end ORDER BY ord RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS last_sell_timestamp,
  arg_min(px, ord) OVER (PARTITION BY symbol, window_end ORDER BY ord RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS open,
  max(px) OVER (PARTITION BY symbol, window_end ORDER BY ord RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS high,
  min(px) OVER (PARTITION BY symbol, window_end ORDER BY ord RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS low,
  arg_max(px, ord) OVER (PARTITION BY symbol, window_end ORDER BY ord RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS close
FROM t
