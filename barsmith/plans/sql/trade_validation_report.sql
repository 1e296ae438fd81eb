-- Per symbol, the rows the bar rules treat specially.
SELECT symbol, count(*) AS rows,
       count_if(side IS NULL) AS null_side,
       count_if(side IS NOT NULL AND side NOT IN ('Buy', 'Sell')) AS other_side,
       count_if(price IS NULL) AS null_price,
       count_if(price <= 0) AS nonpositive_price,
       count_if(size IS NULL) AS null_size,
       count_if(size <= 0) AS nonpositive_size,
       count_if(timestamp IS NULL) AS null_timestamp
FROM trade_history
GROUP BY symbol
