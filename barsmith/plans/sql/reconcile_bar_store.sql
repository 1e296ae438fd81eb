-- Stored against recomputed bars over 2024-05-10 00:01 to 2024-05-11 00:00 UTC.
WITH stored AS (
    SELECT DISTINCT * FROM bar_store
    WHERE timestamp BETWEEN TIMESTAMPTZ '2024-05-10 00:01:00+00' AND TIMESTAMPTZ '2024-05-11 00:00:00+00'
), fresh AS (
    SELECT * FROM (SELECT *, window_end AS timestamp, timezone('UTC', window_end) AS timestamp_tf_rounded_ntz,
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
))
    WHERE timestamp BETWEEN TIMESTAMPTZ '2024-05-10 00:01:00+00' AND TIMESTAMPTZ '2024-05-11 00:00:00+00'
), keys AS (
    SELECT symbol, timestamp FROM stored UNION SELECT symbol, timestamp FROM fresh
)
SELECT k.symbol, k.timestamp,
       (SELECT count(*) FROM stored s WHERE s.symbol = k.symbol AND s.timestamp = k.timestamp) AS stored_rows,
       CASE
         WHEN NOT EXISTS (SELECT 1 FROM stored s WHERE s.symbol = k.symbol AND s.timestamp = k.timestamp) THEN 'missing'
         WHEN NOT EXISTS (SELECT 1 FROM fresh r WHERE r.symbol = k.symbol AND r.timestamp = k.timestamp) THEN 'extra'
         WHEN EXISTS (SELECT 1 FROM stored s JOIN fresh r USING (symbol, timestamp)
                      WHERE s.symbol = k.symbol AND s.timestamp = k.timestamp AND s.trades IS NOT DISTINCT FROM r.trades AND s.buys IS NOT DISTINCT FROM r.buys AND s.sells IS NOT DISTINCT FROM r.sells AND s.buy_volume IS NOT DISTINCT FROM r.buy_volume AND s.sell_volume IS NOT DISTINCT FROM r.sell_volume AND s.buy_open IS NOT DISTINCT FROM r.buy_open AND s.sell_open IS NOT DISTINCT FROM r.sell_open AND s.buy_high IS NOT DISTINCT FROM r.buy_high AND s.sell_high IS NOT DISTINCT FROM r.sell_high AND s.buy_low IS NOT DISTINCT FROM r.buy_low AND s.sell_low IS NOT DISTINCT FROM r.sell_low AND s.buy_close IS NOT DISTINCT FROM r.buy_close AND s.sell_close IS NOT DISTINCT FROM r.sell_close AND s.last_buy_timestamp IS NOT DISTINCT FROM r.last_buy_timestamp AND s.last_sell_timestamp IS NOT DISTINCT FROM r.last_sell_timestamp AND s.open IS NOT DISTINCT FROM r.open AND s.high IS NOT DISTINCT FROM r.high AND s.low IS NOT DISTINCT FROM r.low AND s.close IS NOT DISTINCT FROM r.close) THEN 'equal'
         ELSE 'differ'
       END AS status,
       (SELECT arg_max(s.trades, s.processing_timestamp) FROM stored s WHERE s.symbol = k.symbol AND s.timestamp = k.timestamp) AS trades_stored,
       (SELECT max(r.trades) FROM fresh r WHERE r.symbol = k.symbol AND r.timestamp = k.timestamp) AS trades_recomputed
FROM keys k
