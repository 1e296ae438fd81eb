WITH once AS (
    SELECT * FROM trade_history
    WHERE timestamp IS NOT NULL AND price > 0 AND size > 0
    QUALIFY row_number() OVER (PARTITION BY trdMatchID ORDER BY seq) = 1
),
changes AS (
    SELECT symbol, CAST(timestamp AS DATE) AS day, date_trunc('minute', timestamp) AS minute, arg_max(price, seq) AS last_price
    FROM once GROUP BY ALL
),
volatility AS (
    SELECT symbol, day, sqrt(coalesce(sum(change * change), 0)) AS volatility
    FROM (SELECT symbol, day, ln(last_price / lag(last_price) OVER (PARTITION BY symbol, day ORDER BY minute)) AS change FROM changes)
    GROUP BY ALL
),
days AS (
    SELECT
        symbol,
        CAST(timestamp AS DATE) AS day,
        count(*) AS trades,
        CAST(sum(size) AS BIGINT) AS volume,
        sum(price * size) / sum(size) AS vwap,
        sum(CASE WHEN side = 'Buy' THEN size ELSE 0 END) / sum(size) AS buy_share,
        arg_min(price, seq) AS open,
        max(price) AS high,
        min(price) AS low,
        arg_max(price, seq) AS close,
        count(DISTINCT date_trunc('minute', timestamp)) AS active_minutes
    FROM once GROUP BY ALL
)
SELECT days.*, volatility FROM days JOIN volatility USING (symbol, day)
