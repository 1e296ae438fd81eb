-- Per candidate grace, how many trades, bars and symbols would be late.
WITH t AS (
    SELECT symbol, arrival_ts, TIMESTAMPTZ '1970-01-01 00:00:00+00' + to_microseconds((epoch_us(timestamp) // 60000000 + 1) * 60000000) AS window_end
    FROM trade_history WHERE timestamp IS NOT NULL
), g AS (
    SELECT * FROM (VALUES (1), (4), (10), (60), (300)) v(grace_seconds)
)
SELECT CAST(g.grace_seconds AS INTEGER) AS grace_seconds, count(*) AS trades,
       count_if(epoch_us(arrival_ts) - epoch_us(window_end) >= g.grace_seconds * 1000000) AS late_trades,
       count(DISTINCT (symbol, window_end)) FILTER (WHERE epoch_us(arrival_ts) - epoch_us(window_end) >= g.grace_seconds * 1000000) AS late_bars,
       count(DISTINCT symbol) FILTER (WHERE epoch_us(arrival_ts) - epoch_us(window_end) >= g.grace_seconds * 1000000) AS symbols_affected
FROM t CROSS JOIN g
GROUP BY g.grace_seconds
