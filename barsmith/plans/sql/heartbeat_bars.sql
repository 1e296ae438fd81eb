-- Deadline bars and their copies every 63 s until the next bar arrives or 2024-05-13 00:00 UTC.
WITH b AS (
SELECT *, window_end AS timestamp, timezone('UTC', window_end) AS timestamp_tf_rounded_ntz,
       window_end AS timestamp_tf_rounded_tz, window_end + INTERVAL 4 SECOND AS processing_timestamp
FROM (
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
WHERE arrival_ts < window_end + INTERVAL 4 SECOND
GROUP BY symbol, window_end
)
), n AS (
    SELECT *, least(coalesce(epoch_us(lead(processing_timestamp) OVER (PARTITION BY symbol ORDER BY processing_timestamp)), 1715558400000000), 1715558400000000) AS stop_us
    FROM b
), k AS (
    SELECT *, unnest(generate_series(0, greatest(CAST(ceil((stop_us - epoch_us(processing_timestamp)) / 63000000.0) AS BIGINT) - 1, 0))) AS k FROM n
), l AS (
    SELECT *, CASE WHEN k > 0 THEN processing_timestamp + to_microseconds(k * 63000000) ELSE timestamp END AS label FROM k
)
SELECT symbol, trades, buys, sells, buy_volume, sell_volume, buy_open, sell_open, buy_high, sell_high, buy_low, sell_low, buy_close, sell_close, last_buy_timestamp, last_sell_timestamp, open, high, low, close,
       label AS timestamp, timezone('UTC', label) AS timestamp_tf_rounded_ntz, label AS timestamp_tf_rounded_tz,
       CASE WHEN k > 0 THEN label ELSE processing_timestamp END AS processing_timestamp, k > 0 AS is_copy
FROM l
