"""Bars from trades: grouping, measures, wider widths, and time stamps.

Every function takes and returns DataFrames and composes with
``DataFrame.transform``. ``keys`` names the series columns: ``("symbol",)``
gives one series per instrument, ``()`` merges all instruments into one
series as the original single-key job does.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsmith.functions.columns import plus, utc_wall_time, window_end, window_end_closed_right, to_micros
from barsmith.functions.measures import STATE_COLUMNS, measure_columns, merge_aggregates, state_aggregates
from barsmith.schemas import MEASURES


def with_window_end(trades: DataFrame, width="1 minute", ts="timestamp", out="window_end") -> DataFrame:
    """Drop trades without a time and label the rest with their window end."""
    return trades.where(F.col(ts).isNotNull()).withColumn(out, window_end(ts, width))


def bar_states(trades: DataFrame, keys: Sequence[str] = ("symbol",), width="1 minute", order_by="seq") -> DataFrame:
    """One bar state per series and window (see ``functions.measures``).

    One hash aggregation with a partial step before the shuffle, so a symbol
    carrying a large share of all trades sends only one partial state per
    input partition and window across the network.
    """
    keys = list(keys)
    return with_window_end(trades, width).groupBy(*keys, "window_end").agg(*state_aggregates(order_by))


def finish_bars(states: DataFrame, keys: Sequence[str] = ("symbol",), missing_price=-1.0, extra=()) -> DataFrame:
    """Project bar states to the published measures: -1 for prices of a side
    without trades."""
    return states.select(*keys, "window_end", *measure_columns(missing_price), *extra)


def trade_bars(trades: DataFrame, keys: Sequence[str] = ("symbol",), width="1 minute", order_by="seq") -> DataFrame:
    """Buy and sell OHLC bars with counts and volumes per series and window."""
    return finish_bars(bar_states(trades, keys, width, order_by), keys)


def roll_up_states(states: DataFrame, keys: Sequence[str], widths_minutes: Sequence[int], base="1 minute") -> DataFrame:
    """Merge bar states of the base width into several wider widths at once.

    Each wider window is a whole number of base windows, so merging the base
    states is exact, including open and close, which follow the recorded
    order values rather than the window order. Trades are read once; only the
    small state table is shuffled again.
    """
    keys = list(keys)
    base_us = to_micros(base)
    for w in widths_minutes:
        if (w * 60_000_000) % base_us:
            raise ValueError(f"width {w} min is not a multiple of the base width")
    labelled = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(int(w)).alias("width_minutes"),
                    window_end_closed_right("window_end", f"{int(w)} minutes").alias("wide_end"),
                )
                for w in widths_minutes
            ]
        )
    ).alias("_w")
    exploded = states.select(*keys, "window_end", *STATE_COLUMNS, labelled).select(
        "_w.width_minutes", *keys, F.col("_w.wide_end").alias("window_end"), *STATE_COLUMNS
    )
    return exploded.groupBy("width_minutes", *keys, "window_end").agg(*merge_aggregates())


def multi_width_bars(
    trades: DataFrame,
    keys: Sequence[str] = ("symbol",),
    widths_minutes: Sequence[int] = (1, 5, 15, 60, 1440),
    order_by="seq",
) -> DataFrame:
    """Bars at several widths in one job: trades are aggregated once to the
    narrowest width, then the states are merged up."""
    base = f"{min(widths_minutes)} minutes"
    states = bar_states(trades, keys, base, order_by)
    rolled = roll_up_states(states, keys, widths_minutes, base)
    return rolled.select("width_minutes", *keys, "window_end", *measure_columns())


def bars_from_bars(bars: DataFrame, keys: Sequence[str] = ("symbol",), width="1 hour") -> DataFrame:
    """Roll published bars up to a wider width without the trades.

    Counts and volumes add; open and close come from the earliest and latest
    bar with trades, side prices only from bars where that side traded (-1
    otherwise), high and low are extremes over such bars, and last times come
    from the latest bar with that side. Bars carry no arrival order, so this
    equals bars from trades wherever arrival order agrees with window order.
    """
    keys = list(keys)
    we = F.col("window_end")
    has = F.col("trades") > 0
    hb = F.col("buys") > 0
    hs = F.col("sells") > 0

    def first(c, m):
        return F.min_by(c, F.when(m, we))

    def last(c, m):
        return F.max_by(c, F.when(m, we))

    aggs = {
        "trades": F.sum("trades"),
        "buys": F.sum("buys"),
        "sells": F.sum("sells"),
        "buy_volume": F.sum("buy_volume"),
        "sell_volume": F.sum("sell_volume"),
        "buy_open": first("buy_open", hb),
        "sell_open": first("sell_open", hs),
        "buy_high": F.max(F.when(hb, F.col("buy_high"))),
        "sell_high": F.max(F.when(hs, F.col("sell_high"))),
        "buy_low": F.min(F.when(hb, F.col("buy_low"))),
        "sell_low": F.min(F.when(hs, F.col("sell_low"))),
        "buy_close": last("buy_close", hb),
        "sell_close": last("sell_close", hs),
        "last_buy_timestamp": last("last_buy_timestamp", hb),
        "last_sell_timestamp": last("last_sell_timestamp", hs),
        "open": first("open", has),
        "high": F.max(F.when(has, F.col("high"))),
        "low": F.min(F.when(has, F.col("low"))),
        "close": last("close", has),
    }
    rolled = bars.groupBy(*keys, window_end_closed_right("window_end", width).alias("window_end")).agg(
        *[e.alias(n) for n, e in aggs.items()]
    )
    return rolled.select(*keys, "window_end", *measure_columns())


def stamp_bars(bars: DataFrame, processing=None, grace="4 seconds") -> DataFrame:
    """Label final bars with their window end three times (plain, UTC wall time
    without zone, with zone) and add the emission time.

    ``processing`` is a Column for the emission time; by default the bar is
    taken to be emitted ``grace`` after its window ends, which is when the
    live job closes it.
    """
    proc = processing if processing is not None else plus("window_end", grace)
    return (
        bars.withColumn("timestamp", F.col("window_end"))
        .withColumn("timestamp_tf_rounded_ntz", utc_wall_time("window_end"))
        .withColumn("timestamp_tf_rounded_tz", F.col("window_end"))
        .withColumn("processing_timestamp", proc)
    )


def measures_only(df: DataFrame, keys: Sequence[str] = ("symbol",)) -> DataFrame:
    return df.select(*keys, "window_end", *MEASURES)
