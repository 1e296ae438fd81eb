-- Stamped deadline bars with idle minutes carried flat.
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
WHERE arrival_ts < window_end + INTERVAL 4 SECOND
GROUP BY symbol, window_end
), n AS (
    SELECT *, lead(window_end) OVER (PARTITION BY symbol ORDER BY window_end) AS next_end FROM b
), s AS (
    SELECT *, unnest(generate_series(epoch_us(window_end), coalesce(epoch_us(next_end) - 60000000, epoch_us(window_end)), 60000000)) AS e FROM n
), f AS (
    SELECT *, e <> epoch_us(window_end) AS filled FROM s
)
SELECT symbol, TIMESTAMPTZ '1970-01-01 00:00:00+00' + to_microseconds(e) AS window_end,
       CASE WHEN filled THEN 0 ELSE trades END AS trades,
       CASE WHEN filled THEN 0 ELSE buys END AS buys,
       CASE WHEN filled THEN 0 ELSE sells END AS sells,
       CASE WHEN filled THEN 0.0 ELSE buy_volume END AS buy_volume,
       CASE WHEN filled THEN 0.0 ELSE sell_volume END AS sell_volume,
       CASE WHEN filled THEN buy_close ELSE buy_open END AS buy_open,
       CASE WHEN filled THEN sell_close ELSE sell_open END AS sell_open,
       CASE WHEN filled THEN buy_close ELSE buy_high END AS buy_high,
       CASE WHEN filled THEN sell_close ELSE sell_high END AS sell_high,
       CASE WHEN filled THEN buy_close ELSE buy_low END AS buy_low,
       CASE WHEN filled THEN sell_close ELSE sell_low END AS sell_low,
       buy_close,
       sell_close,
       last_buy_timestamp,
       last_sell_timestamp,
       CASE WHEN filled THEN close ELSE open END AS open,
       CASE WHEN filled THEN close ELSE high END AS high,
       CASE WHEN filled THEN close ELSE low END AS low,
       close,
       TIMESTAMPTZ '1970-01-01 00:00:00+00' + to_microseconds(e) AS timestamp, timezone('UTC', TIMESTAMPTZ '1970-01-01 00:00:00+00' + to_microseconds(e)) AS timestamp_tf_rounded_ntz,
       TIMESTAMPTZ '1970-01-01 00:00:00+00' + to_microseconds(e) AS timestamp_tf_rounded_tz, TIMESTAMPTZ '1970-01-01 00:00:00+00' + to_microseconds(e + 4000000) AS processing_timestamp,
       filled AS is_filled
FROM f
