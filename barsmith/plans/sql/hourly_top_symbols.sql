-- Per hour, the five symbols with the most traded size.
WITH per AS (
    SELECT TIMESTAMPTZ '1970-01-01 00:00:00+00' + to_microseconds((epoch_us(timestamp) // 3600000000 + 1) * 3600000000) AS hour_end, symbol,
           sum(coalesce(CAST(size AS DOUBLE), 0.0)) AS volume, count(*) AS trades
    FROM trade_history WHERE timestamp IS NOT NULL
    GROUP BY 1, 2
)
SELECT hour_end, CAST(rank AS INTEGER) AS rank, symbol, volume, trades FROM (
    SELECT *, row_number() OVER (PARTITION BY hour_end ORDER BY volume DESC, symbol ASC) AS rank FROM per
) WHERE rank <= 5
