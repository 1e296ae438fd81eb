-- Each order rebuilt from its fills, with the price before it and up to a minute after it.
WITH t AS (
    SELECT symbol, timestamp, seq, price, size, CASE WHEN side = 'Buy' THEN 'Buy' ELSE 'Sell' END AS side
    FROM trade_history
    WHERE timestamp IS NOT NULL AND price > 0 AND size > 0
    QUALIFY row_number() OVER (PARTITION BY trdMatchID ORDER BY seq) = 1
), p AS (
    SELECT symbol, timestamp, arg_max(price, seq) AS price FROM t GROUP BY ALL
), around AS (
    SELECT symbol, timestamp,
           lag(price) OVER (PARTITION BY symbol ORDER BY timestamp) AS price_before,
           last_value(price) OVER (PARTITION BY symbol ORDER BY timestamp
                                   RANGE BETWEEN CURRENT ROW AND INTERVAL 60 SECONDS FOLLOWING) AS price_after
    FROM p
)
SELECT symbol, timestamp, side, count(*) AS fills, CAST(sum(size) AS BIGINT) AS size,
       sum(price * size) / sum(size) AS average_price,
       CASE WHEN side = 'Buy' THEN max(price) ELSE min(price) END AS worst_price,
       any_value(price_before) AS price_before, any_value(price_after) AS price_after
FROM t JOIN around USING (symbol, timestamp)
GROUP BY symbol, timestamp, side
