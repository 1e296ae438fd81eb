"""What incoming orders paid, and the prices around them.

An order that trades against several others leaves one fill for each, all with
the same time and side. Prices around an order are looked up within ranges of
time, so that a symbol with most of the trades is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barsmith.functions.columns import is_buy, to_micros
from barsmith.operators.reports import first_deliveries


def fills_by_time(history: DataFrame) -> DataFrame:
    """``(symbol, timestamp, last_price, orders)``: at most a buy and a sell
    order for each symbol and trade time, and the price of the last fill.

    Trades without a time or a positive price and size are left out, and
    redelivered ones count once."""
    valid = history.where("timestamp is not null and price > 0 and size > 0")
    trades = first_deliveries(valid.select("trdMatchID", "seq", "symbol", "timestamp", "side", "size", "price"))

    def order(side: str, own: Column, worst) -> Column:
        size, paid = F.when(own, F.col("size")), F.when(own, F.col("price") * F.col("size"))
        return F.struct(
            F.lit(side).alias("side"),
            F.count_if(own).alias("fills"),
            F.sum(size).alias("size"),
            (F.sum(paid) / F.sum(size)).alias("average_price"),
            worst(F.when(own, F.col("price"))).alias("worst_price"),
        )

    bought = is_buy("side")
    orders = F.array(order("Buy", bought, F.max), order("Sell", ~bought, F.min))
    return trades.groupBy("symbol", "timestamp").agg(
        F.max_by("price", "seq").alias("last_price"), F.filter(orders, lambda o: o["fills"] > 0).alias("orders")
    )


def price_impact(fills: DataFrame, ahead="60 seconds", time_range="1 hour") -> DataFrame:
    """One row per order of ``fills``, which :func:`fills_by_time` gives, with
    the symbol's price before it and the last one up to ``ahead`` after it.

    ``fills`` is read twice, so it should be a stored table. Each time range
    also sees the prices that follow it within ``ahead``; the price before its
    first order comes from the last range with trades."""
    ahead_us, range_us = to_micros(ahead), to_micros(time_range)
    if ahead_us > range_us:
        raise ValueError("a time range has to be as long as the time looked ahead")
    at = F.unix_micros("timestamp")
    own = F.floor(at / F.lit(range_us)).cast("long")
    placed = fills.withColumn("_at", at).withColumn("_own", own)
    lasts = placed.groupBy("symbol", "_own").agg(F.max_by("last_price", "_at").alias("_last"))
    by_symbol = Window.partitionBy("symbol").orderBy("_own")
    carried = lasts.select("symbol", F.col("_own").alias("_range"), F.lag("_last").over(by_symbol).alias("_carried"))
    seen_early = F.col("_at") - F.col("_own") * F.lit(range_us) < F.lit(ahead_us)
    ranges = F.when(seen_early, F.array(F.col("_own"), F.col("_own") - 1)).otherwise(F.array("_own"))
    in_range = Window.partitionBy("symbol", "_range").orderBy("_at")
    priced = (
        placed.withColumn("_range", F.explode(ranges))
        .withColumn("_before", F.lag("last_price").over(in_range))
        .withColumn("price_after", F.last("last_price").over(in_range.rangeBetween(0, ahead_us)))
        .where("_range = _own")
        .join(carried, ["symbol", "_range"])
        .withColumn("price_before", F.coalesce("_before", "_carried"))
    )
    return priced.select("symbol", "timestamp", F.inline("orders"), "price_before", "price_after")
