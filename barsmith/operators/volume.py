"""Bars that close after a fixed traded volume instead of a fixed time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barsmith.functions.measures import measure_columns, state_aggregates
from barsmith.operators.running import chunk_of


def volume_bars(
    trades: DataFrame, volume: int = 100_000, keys: Sequence[str] = ("symbol",), order_by="seq", chunks: int | None = None
) -> DataFrame:
    """One bar per series and ``volume`` contracts traded, in arrival order.

    A trade belongs whole to the bar in which the volume before it ends, so a
    large trade can leave numbers without a bar. Trades without a time are left
    out; a null size counts as 0. The running volume is taken within chunks of
    arrival order and added to the total of earlier chunks, so a busy series is
    not one task.
    """
    keys = list(keys)
    chunks = chunks or int(trades.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sized = trades.where(F.col("timestamp").isNotNull()).withColumn("_size", F.coalesce(F.col("size").cast("long"), F.lit(0)))
    cut = chunk_of(sized, order_by, chunks)
    part = [*keys, "_chunk"]
    earlier = Window.rowsBetween(Window.unboundedPreceding, -1)
    before = F.sum("_in_chunk").over(earlier.partitionBy(*keys).orderBy("_chunk"))
    totals = cut.groupBy(*part).agg(F.sum("_size").alias("_in_chunk"))
    totals = totals.select(*[F.col(c).alias(f"_of_{c}") for c in part], before.alias("_earlier"))
    here = F.sum("_size").over(earlier.partitionBy(*part).orderBy(order_by))
    same = [F.col(c).eqNullSafe(F.col(f"_of_{c}")) for c in part]
    placed = cut.withColumn("_here", here).join(totals, same, "left")
    so_far = F.coalesce("_here", F.lit(0)) + F.coalesce("_earlier", F.lit(0))
    numbered = placed.withColumn("bar", F.call_function("div", so_far, F.lit(volume)))
    bars = numbered.groupBy(*keys, "bar").agg(*state_aggregates(order_by))
    return bars.select(*keys, "bar", "first_seq", "last_seq", *measure_columns())
