"""Indicators that chart users expect, over gap-free bars."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

AVERAGED = 20
COMPARED = 14


def bar_indicators(bars: DataFrame) -> DataFrame:
    """Moving averages, price bands, relative strength and true range of each
    symbol's ``bars``, which should have no gaps.

    Values that need more bars than there are so far are null. A symbol is one
    task: its number of bars depends on the time they span, not on its trades."""
    series = Window.partitionBy("symbol").orderBy("window_end")
    averaged, compared = series.rowsBetween(1 - AVERAGED, 0), series.rowsBetween(1 - COMPARED, 0)
    before = F.lag("close").over(series)
    # Greatest and least skip the close that the first bar lacks.
    moves = bars.select(
        "symbol",
        "window_end",
        "close",
        (F.col("close") - before).alias("_change"),
        (F.greatest("high", before) - F.least("low", before)).alias("_true_range"),
        F.row_number().over(series).alias("_n"),
    )
    mean, spread = F.avg("close").over(averaged), 2 * F.stddev_pop("close").over(averaged)
    rises = F.sum(F.greatest("_change", F.lit(0.0))).over(compared)
    falls = F.sum(F.greatest(-F.col("_change"), F.lit(0.0))).over(compared)
    after = lambda n, value: F.when(F.col("_n") >= n, value)
    windowed = moves.select(
        "symbol",
        F.unix_micros("window_end").alias("end_us"),
        "close",
        after(AVERAGED, mean).alias("sma_20"),
        F.lit(0.0).alias("ema_20"),
        after(COMPARED + 1, F.when(rises + falls == 0, 50.0).otherwise(F.try_divide(100 * rises, rises + falls))).alias("rsi_14"),
        after(COMPARED, F.avg("_true_range").over(compared)).alias("atr_14"),
        after(AVERAGED, mean + spread).alias("upper_band"),
        after(AVERAGED, mean - spread).alias("lower_band"),
    )

    def smooth(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("end_us")
        return rows.assign(ema_20=rows["close"].ewm(span=AVERAGED, adjust=False).mean())

    smoothed = windowed.groupBy("symbol").applyInPandas(smooth, windowed.schema)
    return smoothed.select("symbol", F.timestamp_micros("end_us").alias("window_end"), *smoothed.columns[2:])
