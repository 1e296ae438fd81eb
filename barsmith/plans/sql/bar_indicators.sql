-- Chart indicators over hourly bars of valid prices, idle hours carried flat.
WITH b AS (
    SELECT symbol, epoch_us(timestamp) // 3600000000 + 1 AS h,
           max(price) AS high, min(price) AS low, arg_max(price, seq) AS close
    FROM trade_history
    WHERE timestamp IS NOT NULL AND price > 0
    GROUP BY ALL
), n AS (
    SELECT *, lead(h) OVER (PARTITION BY symbol ORDER BY h) AS next_h FROM b
), f AS (
    SELECT symbol, close, h AS real_h, high, low, unnest(generate_series(h, coalesce(next_h - 1, h))) AS h FROM n
), c AS (
    SELECT symbol, h, close, CASE WHEN h = real_h THEN high ELSE close END AS high,
           CASE WHEN h = real_h THEN low ELSE close END AS low,
           lag(close) OVER (PARTITION BY symbol ORDER BY h) AS p,
           row_number() OVER (PARTITION BY symbol ORDER BY h) AS n
    FROM f
), w AS (
    SELECT *,
           avg(close) OVER last_20 AS mean, stddev_pop(close) OVER last_20 AS spread,
           list(close) OVER (PARTITION BY symbol ORDER BY h) AS closes,
           sum(greatest(close - p, 0)) OVER last_14 AS g, sum(greatest(p - close, 0)) OVER last_14 AS l,
           avg(greatest(high - low, coalesce(abs(high - p), 0), coalesce(abs(low - p), 0))) OVER last_14 AS tr
    FROM c
    WINDOW last_20 AS (PARTITION BY symbol ORDER BY h ROWS 19 PRECEDING),
           last_14 AS (PARTITION BY symbol ORDER BY h ROWS 13 PRECEDING)
)
SELECT symbol, TIMESTAMPTZ '1970-01-01 00:00:00+00' + to_microseconds(h * 3600000000) AS window_end, close,
       CASE WHEN n >= 20 THEN mean END AS sma_20,
       list_reduce(closes, lambda e, x: e + (x - e) * 2 / 21) AS ema_20,
       CASE WHEN n >= 15 THEN CASE WHEN g + l = 0 THEN 50 ELSE 100 * g / (g + l) END END AS rsi_14,
       CASE WHEN n >= 14 THEN tr END AS atr_14,
       CASE WHEN n >= 20 THEN mean + 2 * spread END AS upper_band,
       CASE WHEN n >= 20 THEN mean - 2 * spread END AS lower_band
FROM w
