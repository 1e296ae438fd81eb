-- Per symbol, idle minutes inside its active span.
WITH b AS (
    SELECT DISTINCT symbol, TIMESTAMPTZ '1970-01-01 00:00:00+00' + to_microseconds((epoch_us(timestamp) // 60000000 + 1) * 60000000) AS window_end
    FROM trade_history WHERE timestamp IS NOT NULL
), g AS (
    SELECT symbol, window_end,
           (epoch_us(lead(window_end) OVER (PARTITION BY symbol ORDER BY window_end)) - epoch_us(window_end)) // 60000000 - 1 AS gap
    FROM b
)
SELECT symbol, min(window_end) AS first_end, max(window_end) AS last_end, count(*) AS bars,
       (epoch_us(max(window_end)) - epoch_us(min(window_end))) // 60000000 + 1 AS span_minutes,
       (epoch_us(max(window_end)) - epoch_us(min(window_end))) // 60000000 + 1 - count(*) AS idle_minutes,
       coalesce(max(gap), 0) AS longest_gap
FROM g
GROUP BY symbol
