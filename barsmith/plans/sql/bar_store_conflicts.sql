-- Keys of the stored bar table holding two or more distinct rows.
WITH d AS (
    SELECT symbol, trades, buys, sells, buy_volume, sell_volume, buy_open, sell_open, buy_high, sell_high, buy_low, sell_low, buy_close, sell_close, last_buy_timestamp, last_sell_timestamp, open, high, low, close, timestamp, timestamp_tf_rounded_ntz, timestamp_tf_rounded_tz, processing_timestamp, count(*) AS copies FROM bar_store GROUP BY ALL
)
SELECT symbol, timestamp, sum(copies) AS rows, count(*) AS distinct_rows, sum(trades) AS total_trades,
       min(processing_timestamp) AS first_written, max(processing_timestamp) AS last_written
FROM d
GROUP BY symbol, timestamp
HAVING count(*) >= 2
