-- Hourly bars rolled up from minute bars in minute order.
WITH b AS (
SELECT symbol, window_end,
  count(*) AS trades,
  count_if(is_buy) AS buys,
  count_if(NOT is_buy) AS sells,
  sum(CASE WHEN is_buy THEN qty ELSE 0.0 END) AS buy_volume,
  sum(CASE WHEN NOT is_buy THEN qty ELSE 0.0 END) AS sell_volume,
  coalesce(arg_min(px, ord) FILTER (WHERE is_buy), -1.0) AS buy_open,
  coalesce(arg_min(px, ord) FILTER (WHERE NOT is_buy), -1.0) AS sell_open,
  coalesce(max(px) FILTER (WHERE is_buy), -1.0) AS buy_high,
  coalesce(max(px) FILTER (WHERE NOT is_buy), -1.0) AS sell_high,
  coalesce(min(px) FILTER (WHERE is_buy), -1.0) AS buy_low,
  coalesce(min(px) FILTER (WHERE NOT is_buy), -1.0) AS sell_low,
  coalesce(arg_max(px, ord) FILTER (WHERE is_buy), -1.0) AS buy_close,
  coalesce(arg_max(px, ord) FILTER (WHERE NOT is_buy), -1.0) AS sell_close,
  arg_max(timestamp, ord) FILTER (WHERE is_buy) AS last_buy_timestamp,
  arg_max(timestamp, ord) FILTER (WHERE NOT is_buy) AS last_sell_timestamp,
  arg_min(px, ord) AS open,
  max(px) AS high,
  min(px) AS low,
  arg_max(px, ord) AS close
FROM (
    SELECT symbol, seq AS ord, timestamp, arrival_ts, side = 'Buy' AND side IS NOT NULL AS is_buy,
           coalesce(CAST(size AS DOUBLE), 0.0) AS qty, coalesce(CAST(price AS DOUBLE), 0.0) AS px,
           TIMESTAMPTZ '1970-01-01 00:00:00+00' + to_microseconds((epoch_us(timestamp) // 60000000 + 1) * 60000000) AS window_end
    FROM trade_history
    WHERE timestamp IS NOT NULL
) t

GROUP BY symbol, window_end
), h AS (
    SELECT *, TIMESTAMPTZ '1970-01-01 00:00:00+00' + to_microseconds(((epoch_us(window_end) - 1) // 3600000000 + 1) * 3600000000) AS hour_end FROM b
)
SELECT symbol, hour_end AS window_end,
  sum(trades) AS trades, sum(buys) AS buys, sum(sells) AS sells,
  sum(buy_volume) AS buy_volume, sum(sell_volume) AS sell_volume,
  coalesce(arg_min(buy_open, window_end) FILTER (WHERE buys > 0), -1.0) AS buy_open,
  coalesce(arg_min(sell_open, window_end) FILTER (WHERE sells > 0), -1.0) AS sell_open,
  coalesce(max(buy_high) FILTER (WHERE buys > 0), -1.0) AS buy_high,
  coalesce(max(sell_high) FILTER (WHERE sells > 0), -1.0) AS sell_high,
  coalesce(min(buy_low) FILTER (WHERE buys > 0), -1.0) AS buy_low,
  coalesce(min(sell_low) FILTER (WHERE sells > 0), -1.0) AS sell_low,
  coalesce(arg_max(buy_close, window_end) FILTER (WHERE buys > 0), -1.0) AS buy_close,
  coalesce(arg_max(sell_close, window_end) FILTER (WHERE sells > 0), -1.0) AS sell_close,
  arg_max(last_buy_timestamp, window_end) FILTER (WHERE buys > 0) AS last_buy_timestamp,
  arg_max(last_sell_timestamp, window_end) FILTER (WHERE sells > 0) AS last_sell_timestamp,
  coalesce(arg_min(open, window_end) FILTER (WHERE trades > 0), -1.0) AS open,
  coalesce(max(high) FILTER (WHERE trades > 0), -1.0) AS high,
  coalesce(min(low) FILTER (WHERE trades > 0), -1.0) AS low,
  coalesce(arg_max(close, window_end) FILTER (WHERE trades > 0), -1.0) AS close
FROM h
GROUP BY symbol, hour_end
