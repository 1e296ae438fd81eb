-- Match ids held by two or more archive rows.
SELECT trdMatchID, min(symbol) AS symbol, count(*) AS copies, count(DISTINCT seq) AS deliveries,
       min(arrival_ts) AS first_arrival, max(arrival_ts) AS last_arrival
FROM trade_history
GROUP BY trdMatchID
HAVING count(*) >= 2
