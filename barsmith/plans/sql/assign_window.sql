-- Every archived trade with the end of its one-minute window.
SELECT seq, symbol, timestamp,
       CASE WHEN timestamp IS NULL THEN NULL ELSE TIMESTAMPTZ '1970-01-01 00:00:00+00' + to_microseconds((epoch_us(timestamp) // 60000000 + 1) * 60000000) END AS window_end
FROM trade_history
