"""barsmith: buy and sell OHLC time bars from exchange trades, on Spark tables and streams."""
