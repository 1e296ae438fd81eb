-- Per symbol and UTC day, trades that missed the 4 s closing deadline.
WITH t AS (
    SELECT symbol, timestamp, arrival_ts, TIMESTAMPTZ '1970-01-01 00:00:00+00' + to_microseconds((epoch_us(timestamp) // 60000000 + 1) * 60000000) AS window_end
    FROM trade_history WHERE timestamp IS NOT NULL
), l AS (
    SELECT *, CAST(timezone('UTC', timestamp) AS DATE) AS day,
           arrival_ts >= window_end + INTERVAL 4 SECOND AS late,
           (epoch_us(arrival_ts) - epoch_us(window_end) - 4000000) // 1000 AS lateness_ms
    FROM t
)
SELECT symbol, day, count(*) AS trades, count_if(late) AS late_trades,
       count(DISTINCT window_end) FILTER (WHERE late) AS late_minutes,
       max(lateness_ms) FILTER (WHERE late) AS max_lateness_ms
FROM l
GROUP BY symbol, day
